"""Audit how document filters interact: what each removes, alone and after others, in every order.

A document's failures are a mask, one bit per filter. In an order of filters it is removed by the first
filter that it fails. Orders that begin alike stand together in lexicographic order, so the orders in which
a mask is removed at a given step are intervals of ranks. Every mask adds its count at the ends of its
intervals, and running sums over the ranks give the totals of all orders at once. Documents are only ever
counted by mask, so the work on them does not grow with the number of orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, repeated text
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
COUNTS = ("n", "good", "toxic")


def text_failures(text: str) -> int:
    """Mask of the filters that look at one text only: A is bit 0, D is bit 3."""
    data = text.encode()
    words = data.split()
    without = lambda characters: len(data.translate(None, characters))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(data) - without(CAPITALS)) > 2 * len(text)) << 2
        | (without(SYMBOLS) < len(data)) << 3
    )


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source), a digest of the text and the mask of its own failures, per row."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary()),
                    pa.array([text_failures(t) for t in texts], pa.int32()),
                ],
                names=["doc_id", "part", "digest", "mask"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(judge, "doc_id long, part string, digest binary, mask int")


def count_masks(docs: DataFrame, labels: DataFrame, work_dir: str) -> DataFrame:
    """(part, mask, n, good, toxic): documents by source and by the filters that they fail.

    A text is repeated if a smaller doc_id has the same one. Only the first document of each text is looked
    up, by its doc_id, so that a text with very many copies is never gathered in one place. The judged rows,
    without texts, are written under ``work_dir``.
    """
    judged(docs).write.parquet(f"{work_dir}/judged")
    rows = docs.sparkSession.read.parquet(f"{work_dir}/judged")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    label = lambda name: F.coalesce(F.col(name) == 1, F.lit(False)).alias(name)
    known = labels.select("doc_id", label("quality"), label("toxic"), F.lit(None).cast("binary").alias("digest"))
    marks = known.unionByName(first.select("doc_id", F.lit(False).alias("quality"), F.lit(False).alias("toxic"), "digest"))
    marks = marks.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id"))
    marks = marks.agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"), F.collect_set("digest").alias("firsts"))
    repeated = F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("firsts", F.col("digest")), F.lit(False))
    found = rows.join(marks, F.col("doc_id") == F.col("_id"), "left")
    mask = F.col("mask") + F.when(repeated, 1 << FILTERS.index("E")).otherwise(0)
    return found.groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def removal_intervals(mask: int, size: int) -> list[tuple[int, int, int]]:
    """(step, first rank, rank after the last) of the orders of ``size`` filters that remove a mask at a step.

    A prefix of an order fixes its rank's leading Lehmer digits: each digit is the place of the next filter
    among those not used yet, worth the factorial of the number of filters left after it.
    """
    found = []

    def extend(start: int, left: list[int]) -> None:
        step, width = size - len(left), factorial(len(left) - 1)
        for digit, one in enumerate(left):
            begin = start + digit * width
            if mask >> one & 1:
                found.append((step, begin, begin + width))
            elif len(left) > 1:
                extend(begin, left[:digit] + left[digit + 1 :])

    extend(0, list(range(size)))
    return found


def totals(masks: pd.DataFrame, filters: str) -> pd.DataFrame:
    """One row per order and step from the counts by mask (``mask`` and COUNTS) of one part."""
    size = len(filters)
    counts, failures = masks[list(COUNTS)].to_numpy(np.int64), masks["mask"].to_numpy()
    change = np.zeros((size, factorial(size) + 1, len(COUNTS)), np.int64)
    for mask, row in zip(failures, counts):
        for step, begin, end in removal_intervals(int(mask), size):
            change[step, begin] += row
            change[step, end] -= row
    removed = change.cumsum(axis=1)[:, :-1]
    orders = np.array(list(permutations(range(size))))  # in lexicographic order
    used = orders.T  # the filter of each step and order
    n = counts[:, 0]
    fails = np.array([n[failures >> f & 1 == 1].sum() for f in range(size)])
    alone = np.array([n[failures == 1 << f].sum() for f in range(size)])
    shapley = np.bincount(used.ravel(), removed[..., 0].ravel(), size).astype(np.int64)
    gone = removed[..., 0].cumsum(axis=0)
    columns = {
        "kept": n.sum() - gone,
        "removed": removed[..., 0],
        "redundant": fails[used] - removed[..., 0],
        "unique_fails": alone[used],
        "good_lost": removed[..., 1],
        "toxic_lost": removed[..., 2],
        "shapley": shapley[used],
    }
    names = np.array(["".join(filters[f] for f in order) for order in orders])
    out = pd.DataFrame({"filter_order": np.tile(names, size), "step": np.repeat(np.arange(1, size + 1, dtype=np.int32), len(orders))})
    return out.assign(**{name: values.ravel() for name, values in columns.items()})


def audit_orders(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Totals of every part, order of ``filters`` and step, from ``masks`` (part, mask, n, good, toxic).

    Bit i of a mask says that the i-th filter fails. Columns: kept after the step; removed by it; redundant,
    failing its filter but gone before; unique_fails, failing its filter and no other; good_lost and
    toxic_lost, removed ones with that label; shapley, what its filter removes over all orders. A part has at
    most one row per mask, so a task holds a few rows whatever the corpus. No rows give no rows.
    """

    def audit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return totals(group, filters).assign(part=key[0])

    counted = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return masks.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {counted}")


def audit_filters(docs: DataFrame, labels: DataFrame, work_dir: str) -> DataFrame:
    """Audit the five filters in FILTERS over ``docs`` (doc_id, text, source), per source.

    A fails texts under 200 words, B those with fewer than half as many distinct words as words, C those with
    over 2% capitals (A-Z), D those with one of SYMBOLS, E those that a smaller doc_id has too. Words are
    separated by blanks, tabs and line ends. A null text counts as an empty one, a null source as ''. Rows
    with a null doc_id never fail E; of rows with one doc_id and text, all are first. A document is good or
    toxic if any of its rows in ``labels`` (doc_id, quality, toxic) has the value 1. Empty tables give no rows.
    """
    return audit_orders(count_masks(docs, labels, work_dir))
