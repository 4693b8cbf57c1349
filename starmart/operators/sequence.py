"""Runs over each key's ordered events, computed without putting a whole key into one task.

Level histories and gap-based sessions need each user's events in order. A plain
``Window.partitionBy(user)`` sorts all of a user's events in one task, and one shared account can hold
a large share of all events. Here the events of a key are cut into chunks by a time bucket of the
first order column (``ts``):

1. Inside each (key, bucket) chunk a window finds each event's neighbour (``lag`` / ``lead``) and
   which events start a run, where the neighbour is in the same chunk.
2. A small summary with one row per chunk (its first and last event, its last local run start) is
   windowed per key, giving each chunk its neighbouring chunks' boundary events and the run start
   carried in from earlier chunks.
3. The summary joins back on (key, bucket) - the same partitioning as step 1, so the events are
   shuffled once - and every event gets its run start.

Run aggregates then group by (key, run start) with partial aggregation, so even a run holding a
large share of all events is combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import MS_PER_HOUR, floor_div

BreakRule = Callable[[Column, Column], Column]


def mark_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    is_break: BreakRule,
    *,
    bucket_ms: int = MS_PER_HOUR,
) -> DataFrame:
    """Add ``_start`` (does this event start a run), ``_run`` (order struct of its run's first event)
    and ``_next`` (carried columns of the following event of the key, NULL for the last).

    ``order[0]`` is an epoch-millisecond column; ``is_break(prev, cur)`` compares the ``carry``
    structs of consecutive events and is only called with a non-NULL ``prev``.
    """
    d = df.select(
        "*",
        floor_div(F.col(order[0]), bucket_ms).alias("_b"),
        F.struct(*[F.col(c) for c in order]).alias("_ord"),
        F.struct(*[F.col(c) for c in carry]).alias("_cur"),
    )
    w = Window.partitionBy(key, "_b").orderBy(*[F.col(c) for c in order])
    d = (
        d.withColumn("_rn", F.row_number().over(w))
        .withColumn("_prev", F.lag("_cur").over(w))
        .withColumn("_next_local", F.lead("_cur").over(w))
    )
    d = d.withColumn("_local_start", F.when(F.col("_rn") > 1, is_break(F.col("_prev"), F.col("_cur"))))
    summary = d.groupBy(key, "_b").agg(
        F.min_by("_cur", "_ord").alias("_first_cur"),
        F.min("_ord").alias("_first_ord"),
        F.max_by("_cur", "_ord").alias("_last_cur"),
        F.max(F.when(F.col("_local_start"), F.col("_ord"))).alias("_last_local_start"),
    )
    ws = Window.partitionBy(key).orderBy("_b")
    summary = (
        summary.withColumn("_prev_last", F.lag("_last_cur").over(ws))
        .withColumn("_next_first", F.lead("_first_cur").over(ws))
        .withColumn(
            "_first_start",
            F.when(F.col("_prev_last").isNull(), F.lit(True)).otherwise(
                is_break(F.col("_prev_last"), F.col("_first_cur"))
            ),
        )
        .withColumn(
            "_chunk_last_start",
            F.coalesce(F.col("_last_local_start"), F.when(F.col("_first_start"), F.col("_first_ord"))),
        )
        .withColumn(
            "_carry_in",
            F.last("_chunk_last_start", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(key, "_b", "_first_start", "_carry_in", "_next_first")
    )
    d = d.join(summary, [key, "_b"])
    d = d.withColumn("_start", F.when(F.col("_rn") == 1, F.col("_first_start")).otherwise(F.col("_local_start")))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn(
        "_run",
        F.coalesce(F.last(F.when(F.col("_start"), F.col("_ord")), ignorenulls=True).over(upto), F.col("_carry_in")),
    ).withColumn("_next", F.coalesce(F.col("_next_local"), F.col("_next_first"))).drop(
        "_b", "_ord", "_cur", "_rn", "_prev", "_next_local", "_local_start", "_first_start", "_carry_in", "_next_first"
    )


def gap_sessions(df: DataFrame, key: str, ts: str, gap_ms: int, order: Sequence[str] | None = None) -> DataFrame:
    """Mark gap-based sessions: a new one starts where more than ``gap_ms`` passed since the key's
    previous event (a gap of exactly ``gap_ms`` still joins)."""
    return mark_runs(
        df,
        key,
        order or [ts],
        [ts],
        lambda prev, cur: (cur[ts] - prev[ts]) > F.lit(gap_ms),
        bucket_ms=max(gap_ms, MS_PER_HOUR),
    )


def value_runs(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Mark maximal runs of consecutive events with an unchanged ``value``."""
    return mark_runs(df, key, order, [order[0], value], lambda prev, cur: ~cur[value].eqNullSafe(prev[value]))
