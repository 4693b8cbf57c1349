"""Helpers for comparing Spark results with DuckDB equivalent DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("event_log", "event_json", "json_paths", "song_records", "song_json", "bucket_objects")


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (e.g. 'sf0.01'), under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(got, expected, *, rel: float = 1e-9) -> None:
    """Compare two bags of rows; floats agree to a relative tolerance."""
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
