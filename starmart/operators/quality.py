"""Column rules checked before a write: required columns, string limits and declared keys.

Parquet accepts NULLs and any string length, so the declared rules are checked explicitly. All rules of
a table are counted in **one** aggregation (a partial aggregate per task, then a single-row merge), and
the write happens only when every count is zero, which makes a load all or nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import text_length
from starmart.schema import TableSpec

log = logging.getLogger(__name__)


class RuleViolation(ValueError):
    """Raised when rows break declared rules; nothing has been written when it is raised."""

    def __init__(self, table: str, counts: Mapping[tuple[str, str], int]):
        self.table = table
        self.counts = dict(counts)
        detail = ", ".join(f"{c} {r}: {n}" for (c, r), n in sorted(self.counts.items()))
        super().__init__(f"{table}: rows break declared rules ({detail})")


def rule_conditions(
    spec: TableSpec,
    *,
    unit: str = "bytes",
    required: bool = True,
    lengths: bool = True,
    extra: Mapping[tuple[str, str], Column] | None = None,
) -> dict[tuple[str, str], Column]:
    """Boolean column per (column, rule) that is true on a row breaking that rule."""
    conds: dict[tuple[str, str], Column] = {}
    for c in spec.columns:
        if required and c.required:
            conds[(c.name, "not_null")] = F.col(c.name).isNull()
        if lengths and c.max_bytes is not None:
            conds[(c.name, "length")] = F.coalesce(text_length(c.name, unit) > c.max_bytes, F.lit(False))
    for k, cond in (extra or {}).items():
        conds[k] = F.coalesce(cond, F.lit(False))
    return conds


def violation_counts(
    df: DataFrame, spec: TableSpec, *, unit: str = "bytes", extra: Mapping[tuple[str, str], Column] | None = None
) -> DataFrame:
    """(table_name, column_name, rule, n_rows) for every declared rule, zero counts included."""
    conds = rule_conditions(spec, unit=unit, extra=extra)
    if not conds:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, n_rows bigint")
    aliases = [f"r{i}" for i in range(len(conds))]
    agg = df.agg(*[F.count_if(cond).alias(a) for cond, a in zip(conds.values(), aliases)])
    stack = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(a).alias("n_rows"))
            for (col, rule), a in zip(conds.keys(), aliases)
        ]
    )
    return agg.select(F.inline(stack)).select(
        F.lit(spec.name).alias("table_name"), "column_name", "rule", F.col("n_rows").cast("bigint")
    )


def check_rules(
    df: DataFrame,
    spec: TableSpec,
    *,
    unit: str = "bytes",
    extra: Mapping[tuple[str, str], Column] | None = None,
    also: Mapping[str, Column] | None = None,
) -> int | tuple[int, dict]:
    """Count the rows of ``df`` and raise :class:`RuleViolation` if any breaks a rule of ``spec``.

    One aggregation computes the row count and every rule count together; it reads every checked
    column, so column pruning cannot skip the check. Returns the row count, or with ``also`` (named
    aggregate columns computed in the same pass) the row count and those values.
    """
    conds = rule_conditions(spec, unit=unit, extra=extra)
    keys = list(conds)
    more = [c.alias(f"_also_{name}") for name, c in (also or {}).items()]
    row = df.agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(conds[k]).alias(f"r{i}") for i, k in enumerate(keys)], *more
    ).first()
    bad = {k: row[f"r{i}"] for i, k in enumerate(keys) if row[f"r{i}"]}
    if bad:
        raise RuleViolation(spec.name, bad)
    log.info("%s: %d rows, all declared rules hold", spec.name, row["n"])
    if also:
        return int(row["n"]), {name: row[f"_also_{name}"] for name in also}
    return int(row["n"])


def require_valid(
    df: DataFrame, spec: TableSpec, *, unit: str = "bytes", extra: Mapping[tuple[str, str], Column] | None = None
) -> None:
    """Raise :class:`RuleViolation` if any row of ``df`` breaks a rule of ``spec``."""
    check_rules(df, spec, unit=unit, extra=extra)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in declared order, cast to the declared types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, with their row counts (partial aggregation first)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
