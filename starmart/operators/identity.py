"""Surrogate keys: give every row of a batch a distinct BIGINT id starting at a base value.

A global ``row_number()`` would pull every row into one task, and ``monotonically_increasing_id`` alone
changes when a partition is recomputed after a shuffle. Instead the batch is first checkpointed to the
shared folder, which fixes its partitions and their row order; then the rows of each partition are
numbered in place and shifted by the row count of all earlier partitions. Only the table of
per-partition counts (one row per partition) passes through a single task, and it is broadcast with a
bound equal to the partition count. The ids are dense: ``base`` to ``base + n - 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import shared_dir, shuffles_removed

PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index in partition


def stable_copy(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder so recomputation sees the same partitions and order."""
    shared_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a new query, as the setting is read when one is made


def _ids_before(width: str):
    """Add ``_before``: how many ids the earlier rows of the same partition take."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = 0
        for batch in batches:
            n = batch.column(width).fill_null(1).to_numpy(zero_copy_only=False).astype("int64")
            before = taken + n.cumsum() - n
            taken += int(n.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], names=[*batch.schema.names, "_before"])

    return count


def assign_identity(
    df: DataFrame, base: int | Column | Callable[[int], int], id_col: str, *, stable: bool = False, width: str | None = None
) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` densely from ``base``.

    ``base`` may be a function of the row count, called once the per-partition counts are known
    (for example to reserve an id range before anything is written). ``stable=True`` says ``df`` is
    already read from files or a checkpoint; otherwise it is checkpointed first. A row takes as many
    ids as the column ``width`` says (one if NULL) and is given the first.
    """
    src = df if stable else stable_copy(df)
    tagged = src.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    n_ids = F.sum(F.coalesce(F.col(width), F.lit(1))) if width else F.count(F.lit(1))
    counts = tagged.groupBy("_pid").agg(n_ids.alias("_n"))
    if callable(base):
        # one row per partition: small, and fixed because the input is stable
        per_part = counts.collect()
        base = base(sum(r["_n"] for r in per_part))
        counts = df.sparkSession.createDataFrame(per_part, "_pid int, _n bigint")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), PARTITION_SHIFT)
    if width:
        tagged, row_in_part = tagged.mapInArrow(_ids_before(width), T.StructType([*tagged.schema.fields, T.StructField("_before", T.LongType())])), F.col("_before")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (base_col.cast("bigint") + F.col("_off") + row_in_part).cast("bigint"))
        .drop("_pid", "_mid", "_off", "_before")
    )
