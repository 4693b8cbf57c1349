"""Song-catalogue quality reports and how well plays match the catalogue.

Plays name songs by title only. These reports show where that lookup goes wrong: titles the
catalogue lacks, titles carried by several records (which multiply fact rows), artist ids under
several names, and song ids whose records disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import utc_date
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from starmart.plans.activity import events_once, is_play, listeners
from starmart.sources.tables import EVENT_LOG, SONG_RECORDS, read_table


def catalogue_titles(song_records: DataFrame, *, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Distinct non-NULL titles as ``_title``, broadcast only if their measured count allows."""
    titles = song_records.where(F.col("title").isNotNull()).select(F.col("title").alias("_title")).distinct()
    return F.broadcast(titles) if titles.count() <= max_broadcast_rows else titles


def unmatched(event_log: DataFrame, song_records: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play())
    titles = catalogue_titles(song_records)
    # one row per title before the join, so a popular or missing title is not a hot key
    songs = plays.groupBy("song").agg(F.count(F.lit(1)).alias("plays"), listeners())
    return songs.join(titles, songs["song"] == titles["_title"], "left_anti")


def match_rates(event_log: DataFrame, song_records: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play())
    titles = catalogue_titles(song_records)
    songs = plays.groupBy(utc_date("ts").alias("event_date"), "song").agg(F.count(F.lit(1)).alias("_n"))
    flagged = songs.join(titles, songs["song"] == titles["_title"], "left")
    return (
        flagged.groupBy("event_date")
        .agg(F.sum("_n").alias("plays"), F.coalesce(F.sum(F.when(F.col("_title").isNotNull(), F.col("_n"))), F.lit(0)).alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def fanout(song_records: DataFrame) -> DataFrame:
    return (
        song_records.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("song_id").alias("n_song_ids"))
        .where(F.col("n_rows") >= 2)
    )


def name_variants(song_records: DataFrame) -> DataFrame:
    names = (
        song_records.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .select("artist_id", "artist_name")
        .distinct()
    )
    return (
        names.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("artist_name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def song_versions(song_records: DataFrame) -> DataFrame:
    """Song ids with several records: rows, and distinct versions over all columns (NULLs equal)."""
    versions = song_records.where(F.col("song_id").isNotNull()).groupBy(*song_records.columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        versions.groupBy("song_id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .select("song_id", F.col("n_rows").cast("bigint"), "n_versions")
    )


def years(song_records: DataFrame) -> DataFrame:
    return (
        song_records.where(F.col("song_id").isNotNull())
        .select("year", "song_id")
        .distinct()
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("songs"))
    )


# Jobs over a source folder.


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched(read_table(spark, source_dir, EVENT_LOG), read_table(spark, source_dir, SONG_RECORDS))


def match_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_rates(read_table(spark, source_dir, EVENT_LOG), read_table(spark, source_dir, SONG_RECORDS))


def title_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return fanout(read_table(spark, source_dir, SONG_RECORDS))


def artist_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_variants(read_table(spark, source_dir, SONG_RECORDS))


def catalogue_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_versions(read_table(spark, source_dir, SONG_RECORDS))


def song_year_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return years(read_table(spark, source_dir, SONG_RECORDS))


_EVENTS = "ev AS (SELECT DISTINCT ON (session_id, item_in_session) * FROM event_log)"

UNMATCHED_PLAYS_SQL = f"""
WITH {_EVENTS}
SELECT song, count(*) AS plays, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
FROM ev WHERE page = 'NextSong' AND (song IS NULL OR song NOT IN (SELECT title FROM song_records WHERE title IS NOT NULL))
GROUP BY song
"""

MATCH_RATE_BY_DAY_SQL = f"""
WITH {_EVENTS}, t AS (SELECT DISTINCT title FROM song_records WHERE title IS NOT NULL),
p AS (SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS d, t.title IS NOT NULL AS m
      FROM ev LEFT JOIN t ON t.title = ev.song WHERE page = 'NextSong')
SELECT d AS event_date, count(*) AS plays, count(*) FILTER (WHERE m) AS matched,
       (count(*) FILTER (WHERE m)) / count(*) AS match_rate FROM p GROUP BY d
"""

TITLE_FANOUT_SQL = """
SELECT title, count(*) AS n_rows, count(DISTINCT song_id) AS n_song_ids FROM song_records
WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""

ARTIST_NAME_VARIANTS_SQL = """
WITH n AS (SELECT DISTINCT artist_id, artist_name FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
SELECT artist_id, count(*) AS n_names, list_sort(list(artist_name)) AS names FROM n
GROUP BY artist_id HAVING count(*) >= 2
"""

CATALOGUE_DUPLICATES_SQL = """
WITH v AS (SELECT song_id, count(*) AS c FROM song_records WHERE song_id IS NOT NULL GROUP BY ALL),
r AS (SELECT song_id, count(*) AS n_rows FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id),
d AS (SELECT song_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM song_records WHERE song_id IS NOT NULL) GROUP BY song_id)
SELECT song_id, n_rows, n_versions FROM r JOIN d USING (song_id) WHERE n_rows >= 2
"""

SONG_YEAR_DISTRIBUTION_SQL = """
SELECT year, count(DISTINCT song_id) AS songs FROM song_records WHERE song_id IS NOT NULL GROUP BY year
"""
