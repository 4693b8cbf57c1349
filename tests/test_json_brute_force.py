"""The raw event batch classified line by line in plain Python gives the same quarantine, good rows
and late-event counts as the Spark jobs."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from starmart.plans import loads
from starmart.schema import STAGING_EVENTS
from tests.helpers import data_dir

SRC = data_dir("sf0.01")
INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def as_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def classify(line, keys):
    try:
        doc = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    row, type_bad, length_bad = {}, False, False
    for key, c in zip(keys, STAGING_EVENTS.columns):
        v = doc.get(key)
        kind = c.dtype.simpleString()
        if v is None:
            row[c.name] = None
            continue
        text = as_text(v)
        if kind == "string":
            row[c.name] = text
            if c.max_bytes is not None and len(text.encode("utf-8")) > c.max_bytes:
                length_bad = True
        elif text == "":
            row[c.name] = None
        elif kind in INT_RANGES:
            lo, hi = INT_RANGES[kind]
            if re.fullmatch(r"[+-]?[0-9]+", text) and lo <= int(text) <= hi:
                row[c.name] = int(text)
            else:
                type_bad = True
        else:
            try:
                row[c.name] = float(text)
            except ValueError:
                type_bad = True
    if type_bad:
        return "type", None
    if length_bad:
        return "length", None
    return None, row


@pytest.fixture(scope="module")
def brute():
    keys = [re.fullmatch(r"\$\['(.+)'\]", p).group(1) for p in pq.read_table(f"{SRC}/json_paths.parquet").sort_by("position").column("json_path").to_pylist()]
    t = pq.read_table(f"{SRC}/event_json.parquet").to_pylist()
    return [(r["object_key"], r["line_no"], r["line"], *classify(r["line"], keys)) for r in t]


def test_quarantine(spark, brute):
    got = sorted(tuple(r) for r in loads.quarantine_event_lines(spark, SRC).collect())
    assert got == sorted((k, n, line, reason) for k, n, line, reason, _ in brute if reason)


def test_good_rows(spark, brute):
    got = sorted(repr(tuple(r)) for r in loads.good_event_lines(spark, SRC).collect())
    want = sorted(repr(tuple(row[c] for c in STAGING_EVENTS.names)) for *_, reason, row in brute if not reason)
    assert got == want


def test_late_lines(spark, brute):
    opened = min(dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", k).group(0)) for k, *_ in brute)
    cutoff = (opened - dt.date(1970, 1, 1)).days * 86_400_000 - 86_400_000
    want = {}
    for *_, reason, row in brute:
        if not reason and row["ts"] is not None and row["ts"] < cutoff:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=row["ts"] // 86_400_000)
            n, p = want.get(day, (0, 0))
            want[day] = (n + 1, p + (row["page"] == "NextSong"))
    got = {r.event_date: (r.late_lines, r.plays) for r in loads.late_event_report(spark, SRC).collect()}
    assert got == want and want


def classify_song(body):
    from starmart.schema import STAGING_SONGS

    ranges = {"int": (-(2**31), 2**31 - 1), "smallint": (-(2**15), 2**15 - 1)}
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    row, type_bad, length_bad = {}, False, False
    for c in STAGING_SONGS.columns:
        v = doc.get(c.name)
        kind = c.dtype.simpleString()
        if v is None:
            row[c.name] = None
            continue
        text = as_text(v)
        if kind == "string":
            row[c.name] = text
            length_bad |= c.max_bytes is not None and len(text.encode("utf-8")) > c.max_bytes
        elif text == "":
            row[c.name] = None
        elif kind in ranges:
            ok = re.fullmatch(r"[+-]?[0-9]+", text) and ranges[kind][0] <= int(text) <= ranges[kind][1]
            row[c.name] = int(text) if ok else None
            type_bad |= not ok
        else:
            try:
                row[c.name] = float(text)
            except ValueError:
                type_bad = True
    if type_bad:
        return "type", None
    if length_bad:
        return "length", None
    return None, row


def test_song_documents(spark):
    from starmart.schema import STAGING_SONGS

    docs = pq.read_table(f"{SRC}/song_json.parquet").to_pylist()
    brute = [(d["object_key"], d["body"], *classify_song(d["body"])) for d in docs]
    got_bad = sorted(tuple(r) for r in loads.quarantine_song_docs(spark, SRC).collect())
    assert got_bad == sorted((k, b, reason) for k, b, reason, _ in brute if reason)
    got = sorted(repr(tuple(r)) for r in loads.good_song_docs(spark, SRC).collect())
    assert got == sorted(repr(tuple(row[c] for c in STAGING_SONGS.names)) for *_, reason, row in brute if not reason)
