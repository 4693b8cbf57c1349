"""Staging: type the parsed event log and song catalogue into the staging layouts, all or nothing.

The event log carries ``user_id`` as text ('' for logged-out events); staging makes it an INT.
Everything else keeps its value: no trimming, no case folding, repeated rows kept. A load fails,
writing nothing, if a user id is neither '' nor digits within 32 bits or a string exceeds its
declared limit in UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import bad_user_id, user_id_from_text
from starmart.operators.quality import conform
from starmart.schema import STAGING_EVENTS, STAGING_SONGS
from starmart.sources.tables import EVENT_LOG, SONG_RECORDS, read_table
from starmart.sources.warehouse import Warehouse


def staged_events(event_log: DataFrame) -> DataFrame:
    """Event-log rows in the staging_events layout (``user_id`` as INT). Lazy; no checks."""
    cols = []
    for c in STAGING_EVENTS.columns:
        if c.name == "user_id":
            cols.append(user_id_from_text("user_id").alias("user_id"))
        else:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
    return event_log.select(*cols)


def staged_songs(song_records: DataFrame) -> DataFrame:
    """Song-catalogue rows in the staging_songs layout. Lazy; no checks."""
    return conform(song_records, STAGING_SONGS)


def stage_event_log(warehouse: Warehouse, event_log: DataFrame) -> int:
    """Append the event log to staging_events after checking it. Returns the rows appended."""
    raw = event_log.select(*STAGING_EVENTS.names[:-1], F.col("user_id").alias("_user_text"))
    typed = raw.select(
        *[F.col(c.name).cast(c.dtype).alias(c.name) for c in STAGING_EVENTS.columns[:-1]],
        user_id_from_text("_user_text").alias("user_id"),
        "_user_text",
    )
    return warehouse.append(
        STAGING_EVENTS, typed, extra={("user_id", "type"): bad_user_id(F.col("_user_text"))}, cache=False
    )


def stage_song_records(warehouse: Warehouse, song_records: DataFrame) -> int:
    """Append the song catalogue to staging_songs after checking it. Returns the rows appended."""
    return warehouse.append(STAGING_SONGS, staged_songs(song_records), cache=False)


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: type and check the event log into a fresh staging_events table; return the table."""
    wh = Warehouse.fresh(spark, "stage-events")
    wh.create([STAGING_EVENTS])
    stage_event_log(wh, read_table(spark, source_dir, EVENT_LOG))
    return wh.read(STAGING_EVENTS)


def stage_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: type and check the song catalogue into a fresh staging_songs table; return the table."""
    wh = Warehouse.fresh(spark, "stage-songs")
    wh.create([STAGING_SONGS])
    stage_song_records(wh, read_table(spark, source_dir, SONG_RECORDS))
    return wh.read(STAGING_SONGS)


STAGE_EVENTS_SQL = """
SELECT artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page,
       registration, session_id, song, status, ts, user_agent,
       CASE WHEN user_id = '' THEN NULL ELSE CAST(user_id AS INTEGER) END AS user_id
FROM event_log
"""

STAGE_SONGS_SQL = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
       duration, year FROM song_records
"""
