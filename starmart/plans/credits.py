"""Crediting plays to single catalogue songs, and paying artists by them.

The fact pairs a play with every catalogue row of its title. For money and rankings a play must count once, so
here it is credited to the one song that fits it best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import utc_date
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join
from starmart.plans.activity import events_once, is_play
from starmart.sources.tables import EVENT_LOG, SONG_RECORDS, read_table


def best_songs(event_log: DataFrame, song_records: DataFrame, *, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """(heard, song_id, artist_id, n_songs) for every song, artist and length that plays name and the catalogue has.

    Songs by the play's artist come first, then those closest in duration, then the smallest ids. Plays that name
    the same things get the same song, so they are reduced to one row before they meet the catalogue."""
    heard = event_log.where(is_play() & F.col("song").isNotNull()).select("song", "artist", "length").distinct()
    songs = song_records.where("song_id is not null and title is not null").select("title", "song_id", "artist_id", "artist_name", "duration").distinct()
    apart = F.abs(F.col("duration") - F.col("length"))
    known = F.coalesce(apart < float("inf"), F.lit(False))
    order = F.struct(
        (~F.coalesce(F.col("artist_name") == F.col("artist"), F.lit(False))).alias("other_artist"),
        (~known).alias("unknown_length"),
        F.when(known, apart).alias("apart"),
        "song_id",
        F.col("artist_id").isNull().alias("no_artist"),
        "artist_id",
    )
    pairs = lookup_join(heard, songs, "song", "title", "inner", max_broadcast_rows=max_broadcast_rows)
    best = pairs.groupBy("song", "artist", "length").agg(F.min(order).alias("best"), F.count_distinct("song_id").alias("n_songs"))
    return best.select(F.struct("song", "artist", "length").alias("heard"), "best.song_id", "best.artist_id", "n_songs")


def credited_plays(event_log: DataFrame, song_records: DataFrame, *, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every play once, with all its columns, its song_id and artist_id (NULL without a match) and n_songs, the
    number of songs that have its title."""
    plays = events_once(event_log, is_play()).withColumn("_heard", F.struct("song", "artist", "length"))
    found = best_songs(event_log, song_records, max_broadcast_rows=max_broadcast_rows)
    out = lookup_join(plays, found, "_heard", "heard", max_broadcast_rows=max_broadcast_rows)
    return out.withColumn("n_songs", F.coalesce("n_songs", F.lit(0).cast("bigint"))).drop("_heard", "heard")


def payouts(plays: DataFrame) -> DataFrame:
    """(month, artist_id, plays, listeners, units) from credited plays.

    Each paying listener has one unit a month, split evenly over what they played; so heavy listeners weigh no
    more than others. Plays without a match share the NULL artist."""
    paid = plays.where("level = 'paid' and user_id <> ''")
    month = F.trunc(utc_date("ts"), "month").alias("month")
    mine = paid.groupBy(month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    part = F.col("n") / F.sum("n").over(Window.partitionBy("month", "user_id"))
    return mine.withColumn("part", part).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("units")
    )


def _credited(spark: SparkSession, source_dir: str) -> DataFrame:
    return credited_plays(read_table(spark, source_dir, EVENT_LOG), read_table(spark, source_dir, SONG_RECORDS))


def credit_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each play of the event log with the one song it is credited to."""
    return _credited(spark, source_dir).select("session_id", "item_in_session", "song_id", "artist_id", "n_songs")


def artist_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each artist earns of the paying listeners' monthly fees."""
    return payouts(_credited(spark, source_dir))


# Equivalent DuckDB SQL; the tests compare it with the Spark jobs.

_CREDITED_CTE = """
p AS (SELECT DISTINCT session_id, item_in_session, ts, user_id, level, song, artist, length FROM event_log WHERE page = 'NextSong'),
c AS (SELECT p.*, s.song_id, s.artist_id, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY
        coalesce(s.artist_name = p.artist, false) DESC,
        CASE WHEN isfinite(s.duration - p.length) THEN abs(s.duration - p.length) END NULLS LAST,
        s.song_id, s.artist_id NULLS LAST) AS place
      FROM p LEFT JOIN (SELECT * FROM song_records WHERE song_id IS NOT NULL) s ON s.title = p.song),
n AS (SELECT session_id, item_in_session, count(DISTINCT song_id) AS n_songs FROM c GROUP BY ALL),
credited AS (SELECT c.*, n_songs FROM c JOIN n USING (session_id, item_in_session) WHERE place = 1)"""

CREDIT_PLAYS_SQL = f"WITH {_CREDITED_CTE}\nSELECT session_id, item_in_session, song_id, artist_id, n_songs FROM credited"

ARTIST_PAYOUTS_SQL = f"""
WITH {_CREDITED_CTE},
m AS (SELECT *, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month FROM credited WHERE level = 'paid' AND user_id <> ''),
u AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY month, user_id) AS part FROM m)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(CAST(part AS DOUBLE)) AS units FROM u GROUP BY month, artist_id
"""
