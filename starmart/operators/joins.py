"""Equi-joins of a large fact-like side to a lookup table, safe against hot keys.

Plays are looked up in the song catalogue by title. A few hit titles carry a large share of all
plays, so a plain shuffle join would send each hit title to a single task. Two strategies:

* **Broadcast** the lookup side when its row count, measured first, is within ``max_broadcast_rows``.
  The large side is then never shuffled and hot keys cost nothing.
* Otherwise a **salted shuffle join**. Keys of the large side are counted with a partial aggregate;
  keys holding at least ``total / max_hot_keys`` rows (and at least ``min_hot_rows``) are hot, so
  at most ``max_hot_keys`` of them exist (a proven bound, which is what lets the hot-key list be
  broadcast). Rows of hot keys are spread
  over ``salt_buckets`` salts by a hash of the row, and the lookup rows of hot keys are copied once per
  salt. Cold keys join as usual. Every row is kept: nothing is dropped or sampled.

NULL keys never match, as in SQL.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_SALT_BUCKETS = 32
DEFAULT_MIN_HOT_ROWS = 100_000  # a key with fewer rows never strains a task


def hot_keys(df: DataFrame, key: str, *, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS, min_rows: int = 1) -> DataFrame:
    """Keys of ``df`` holding at least ``max(min_rows, total / max_hot_keys)`` rows, as ``_hot_key``.

    At most ``max_hot_keys`` keys can pass that threshold, so the result is small by construction.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        threshold = max(min_rows, math.ceil(total / max_hot_keys)) if total else 1
        keys = [r[0] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]
    finally:
        counts.unpersist()
    key_type = df.schema[key].dataType
    return df.sparkSession.createDataFrame([(k,) for k in keys], T.StructType([T.StructField("_hot_key", key_type)]))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    *,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """Shuffle join on ``left_key == right_key`` with hot keys of ``left`` spread over salts."""
    hot = F.broadcast(hot_keys(left, left_key, max_hot_keys=max_hot_keys, min_rows=min_hot_rows))
    left_cols = left.columns
    salted_left = (
        left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
        .withColumn(
            "_salt_l",
            F.when(F.col("_hot_key").isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.lit(salt_buckets)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop("_hot_key")
    )
    salted_right = (
        right.join(hot, F.col(right_key) == F.col("_hot_key"), "left")
        .withColumn(
            "_salt_r",
            F.explode(
                F.when(F.col("_hot_key").isNotNull(), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot_key")
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["_salt_l"] == salted_right["_salt_r"])
    return salted_left.join(salted_right, cond, how).drop("_salt_l", "_salt_r")


def lookup_in_place(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    *,
    null_safe: bool = False,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join that leaves the rows of ``left`` where they are, however many rows of ``right`` each one finds.

    ``right`` is measured, then broadcast in as many parts as ``max_broadcast_rows`` asks for. A key is in one
    part only, and so is each row of ``left``. With ``null_safe``, NULL keys match each other."""
    same = F.col(left_key).eqNullSafe(F.col(right_key)) if null_safe else F.col(left_key) == F.col(right_key)
    parts = max(1, math.ceil(right.count() / max_broadcast_rows))
    of = lambda df, key, i: df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i) if parts > 1 else df
    found = [of(left, left_key, i).join(F.broadcast(of(right, right_key, i)), same, how) for i in range(parts)]
    return reduce(DataFrame.union, found)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """Join ``left`` to the lookup table ``right``; broadcast only after measuring ``right``."""
    if left_key == right_key:
        raise ValueError("give the lookup key a different name from the probe key")
    n_right = right.count()
    if n_right <= max_broadcast_rows:
        return left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    return salted_join(
        left,
        right,
        left_key,
        right_key,
        how,
        salt_buckets=salt_buckets,
        max_hot_keys=max_hot_keys,
        min_hot_rows=min_hot_rows,
    )
