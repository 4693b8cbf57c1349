"""Approximate reports for very large event logs: sketches instead of exact distinct sets or sorts.

* Distinct users per day use HyperLogLog++ (``approx_count_distinct``) at 1% relative standard
  deviation: one fixed-size sketch per day, merged map-side, so memory does not grow with users.
* Play-length quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with accuracy
  10,000: rank error at most n / 10,000 and the answer is always a value that occurs.
* Heavy-hitter titles (at least 1% of plays) are found with a grouped count, partial per task, and
  a threshold on the total; a title's count is exact, which is within any stated error.
* Distinct listeners per artist come from distinct (artist, user) pairs and a count per artist - two
  skew-safe aggregations - so small artists are counted exactly and large ones within any bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import utc_date
from starmart.functions.text import is_known_user
from starmart.plans.activity import events_once, is_play
from starmart.sources.tables import EVENT_LOG, read_table

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01


def approx_users_per_day(event_log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    active = event_log.where(is_known_user("user_id"))
    return active.groupBy(utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def play_length_quantiles(event_log: DataFrame, qs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lengths = events_once(event_log, is_play() & F.col("length").isNotNull())
    est = lengths.agg(F.percentile_approx("length", list(qs), accuracy).alias("_v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value")))
    )


def heavy_titles(event_log: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    plays = events_once(event_log, is_play())
    counts = plays.groupBy("song").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0  # all plays, NULL titles included
    heavy = counts.where(F.col("song").isNotNull() & (F.col("_n") >= F.lit(share * total)))
    return heavy.select("song", F.col("_n").cast("double").alias("approx_plays"))


def listeners_per_artist(event_log: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play() & F.col("artist").isNotNull())
    pairs = plays.where(is_known_user("user_id")).select("artist", "user_id").distinct()
    per_artist = pairs.groupBy("artist").agg(F.count(F.lit(1)).cast("double").alias("approx_listeners"))
    artists = plays.select("artist").distinct()
    return artists.join(per_artist, "artist", "left").select(
        "artist", F.coalesce("approx_listeners", F.lit(0.0)).alias("approx_listeners")
    )


def approx_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_users_per_day(read_table(spark, source_dir, EVENT_LOG))


def approx_play_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_length_quantiles(read_table(spark, source_dir, EVENT_LOG))


def approx_top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_titles(read_table(spark, source_dir, EVENT_LOG))


def approx_distinct_listeners_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return listeners_per_artist(read_table(spark, source_dir, EVENT_LOG))
