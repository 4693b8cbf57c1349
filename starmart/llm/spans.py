"""Column helpers that locate regular-expression matches inside a text, with built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def computed_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` plus new columns that no later filter or projection evaluates a second time.

    The optimizer copies expressions into the filters above them, which would repeat the search of a
    whole text for each use. It does not look through a generator, and this one makes one row per row.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def located(text: Column, pattern: str | Column, measure=F.length) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, size, hit>>``.

    ``start`` and ``size`` are in units of ``measure``: code points by default, or blanks with
    ``count_spaces``. The work is linear in the text: the pieces between matches are measured once.
    Patterns must not match the empty string. A text without a match gives an empty array.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    steps = F.zip_with(
        F.split(text, regex, -1),
        F.regexp_extract_all(text, regex, F.lit(0)),
        lambda gap, hit: F.struct(measure(gap).alias("gap"), measure(hit).alias("size"), hit.alias("hit")),
    )
    none = F.array().cast("array<struct<start:int,size:int,hit:string>>")
    return F.aggregate(
        F.filter(steps, lambda s: s["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["size"]).alias("at"),
            F.concat(
                acc["found"],
                F.array(F.struct((acc["at"] + s["gap"]).alias("start"), s["size"].alias("size"), s["hit"].alias("hit"))),
            ).alias("found"),
        ),
        lambda acc: acc["found"],
    )
