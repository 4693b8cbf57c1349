"""How many sessions play music at the same moment.

Playing times are cut at full hours. Whatever sounds when an hour begins starts there anew, so every hour can
be counted on its own, from zero: running sums never span a day, nor does one task see more than an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import floor_div, utc_date
from starmart.plans.activity import events_once, is_play
from starmart.sources.tables import EVENT_LOG, read_table

HOUR_MS = 3_600_000


def sounding_hours(event_log: DataFrame) -> DataFrame:
    """(session_id, hour, start, end): when plays sound, in whole milliseconds, end excluded, cut at full hours.

    Plays without a finite length above 0 never sound."""
    length = F.col("length")
    plays = events_once(event_log, is_play() & (length > 0) & (length < float("inf")))
    end = F.ceil(F.col("ts") + 1000 * length)
    hours = F.explode(F.sequence(floor_div("ts", HOUR_MS), floor_div(end - 1, HOUR_MS))).alias("hour")
    cut = plays.select("session_id", "ts", end.alias("_end"), hours)
    from_hour = F.col("hour") * HOUR_MS
    return cut.select("session_id", "hour", F.greatest("ts", from_hour).alias("start"), F.least("_end", from_hour + HOUR_MS).alias("end"))


def peak_streams(event_log: DataFrame) -> DataFrame:
    """(event_date, peak_streams, peak_ts): the most sessions playing at one moment of each UTC day, and when first.

    A session counts once however many of its plays overlap."""
    one = Window.partitionBy("session_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # each play adds what no earlier one of its session covers
    start = F.greatest("start", F.coalesce(F.max("end").over(one), F.col("start")))
    alone = sounding_hours(event_log).select("hour", start.alias("start"), "end").where("start < end")
    change = lambda at, by: F.struct(F.col(at).alias("ts"), F.lit(by).alias("change"))
    changes = alone.select("hour", F.inline(F.array(change("start", 1), change("end", -1)))).groupBy("hour", "ts").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("ts"))
    # an hour's last changes lie at its end, which belongs to the next one
    counts = changes.select("hour", "ts", running.alias("streams")).where((F.col("streams") > 0) & (F.col("ts") < (F.col("hour") + 1) * HOUR_MS))
    peak = F.max(F.struct("streams", (-F.col("ts")).alias("before"))).alias("peak")
    days = counts.groupBy(utc_date("ts").alias("event_date")).agg(peak)
    return days.select("event_date", F.col("peak.streams").alias("peak_streams"), (-F.col("peak.before")).alias("peak_ts"))


def simultaneous_listening(event_log: DataFrame, least_seconds: float = 1.0) -> DataFrame:
    """(user_id, shared_seconds, max_streams) of users with several sessions playing at once for ``least_seconds``.

    Overlapping plays of one session count once. Times are offsets within an hour, in milliseconds with their
    fractions, so a busy account is spread over as many tasks as it has hours."""
    length, hour = F.col("length"), floor_div("ts", HOUR_MS)
    plays = events_once(event_log, is_play() & (F.col("user_id") != "") & (length > 0) & (length < float("inf")))
    spans = plays.select("user_id", "session_id", hour.alias("_first"), F.pmod("ts", F.lit(HOUR_MS)).alias("_from"), (F.pmod("ts", F.lit(HOUR_MS)) + 1000 * length).alias("_to"))
    later = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_to") / HOUR_MS) - 1)).alias("_later")
    cut = spans.select("*", later).select(
        "user_id",
        "session_id",
        (F.col("_first") + F.col("_later")).alias("hour"),
        F.when(F.col("_later") == 0, F.col("_from")).otherwise(0).cast("double").alias("start"),
        F.least(F.col("_to") - F.col("_later") * HOUR_MS, F.lit(float(HOUR_MS))).alias("end"),
    )
    before = Window.partitionBy("user_id", "session_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    alone = cut.select("user_id", "hour", start.alias("start"), "end").where("start < end")
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = alone.select("user_id", "hour", F.inline(F.array(change("start", 1), change("end", -1)))).groupBy("user_id", "hour", "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("user_id", "hour").orderBy("at")
    counts = changes.select("user_id", F.sum("change").over(in_order).alias("streams"), (F.lead("at").over(in_order) - F.col("at")).alias("ms"))
    shared = counts.where("streams > 1").groupBy("user_id").agg((F.sum("ms") / 1000).alias("shared_seconds"), F.max("streams").alias("max_streams"))
    return shared.where(F.col("shared_seconds") >= least_seconds)


def shared_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that play in several sessions at the same time, as people do who share a login."""
    return simultaneous_listening(read_table(spark, source_dir, EVENT_LOG))


def peak_streams_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_streams(read_table(spark, source_dir, EVENT_LOG))
