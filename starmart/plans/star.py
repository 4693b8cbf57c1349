"""The star schema: the songplays fact and the users, songs, artists and time dimensions.

Each builder is a pure DataFrame -> DataFrame transform over the staging layouts:

* **fact** - play events (page exactly 'NextSong') looked up in the catalogue by exact title. A play
  pairs with every catalogue row of that title, repeated rows included, and a play with no match
  keeps one row with NULL song and artist ids.
* **users** - every event at each user's latest ``ts`` (any page); ties all survive.
* **songs / artists** - distinct catalogue rows that have an id, distinct over the whole row.
* **time** - one row per distinct event ``ts`` with its UTC calendar parts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_parts, utc_date
from starmart.operators.identity import assign_identity, stable_copy
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_in_place, lookup_join
from starmart.operators.ranking import latest_per_key
from starmart.plans.staging import staged_events, staged_songs
from starmart.schema import PLAY_DATE, SONGPLAYS, SONGS, TIME, USERS
from starmart.sources.tables import EVENT_LOG, SONG_RECORDS, read_table

PLAY_PAGE = "NextSong"
ROWS_PER_TASK = 1_000_000  # fact rows that a task can sort in memory when it writes them
FACT_COLUMNS = [c for c in SONGPLAYS.names if c != "songplay_id"]


def plays(events: DataFrame) -> DataFrame:
    """Play events: page exactly 'NextSong', repeated deliveries kept."""
    return events.where(F.col("page") == PLAY_PAGE)


def named_plays(events: DataFrame) -> DataFrame:
    """Plays with the fact's columns and the title they name; a column ``source_file`` is kept."""
    source = [c for c in events.columns if c == "source_file"]
    return plays(events).select(
        F.col("ts").alias("start_time"), "user_id", "level", "song", "session_id", "location", "user_agent", *source
    )


def titled_songs(songs: DataFrame) -> DataFrame:
    """The catalogue rows that plays can find: ``_title``, ``_song_id`` and ``_artist_id``."""
    return songs.where(F.col("title").isNotNull()).select(
        F.col("title").alias("_title"), F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id")
    )


def fact_rows(
    events: DataFrame,
    songs: DataFrame,
    *,
    open_titles: bool = False,
    in_order: bool = False,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows without surrogate ids: one per (play, catalogue row with the play's exact title).

    ``open_titles`` adds the title of plays that the catalogue lacks, so that a stored fact can take their song later.
    A column ``source_file`` of ``events`` is kept, so that a stored fact can give back what a file brought.

    The catalogue side is reduced to the three columns the fact needs before the join; the join
    broadcasts it only after measuring it, and otherwise salts hot titles.

    ``in_order`` is for rows that will be stored. Common titles have ever more songs as a catalogue grows, so the
    plays are put in order of time and checkpointed before the lookup. What it makes of them is neither copied
    nor shuffled, and reading it again gives the same partitions.
    """
    p, catalogue = named_plays(events), titled_songs(songs)
    source = [c for c in p.columns if c == "source_file"]
    if in_order:
        wanted = p.where("song is not null").groupBy(F.col("song").alias("_song")).agg(F.count(F.lit(1)).alias("_plays"))
        catalogue = stable_copy(catalogue.join(wanted, F.col("_title") == F.col("_song")).drop("_song"))
        n_rows = p.count() + (catalogue.agg(F.sum("_plays")).first()[0] or 0)  # a few more than there will be
        tasks = max(p.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
        by_time = p.withColumn(PLAY_DATE, utc_date("start_time")).repartitionByRange(tasks, "start_time").sortWithinPartitions(PLAY_DATE, "song")
        joined = lookup_in_place(stable_copy(by_time), catalogue.drop("_plays"), "song", "_title", max_broadcast_rows=max_broadcast_rows)
    else:
        joined = lookup_join(p, catalogue, "song", "_title", "left", max_broadcast_rows=max_broadcast_rows)
    return joined.select(
        "start_time",
        "user_id",
        "level",
        F.col("_song_id").alias("song_id"),
        F.col("_artist_id").alias("artist_id"),
        "session_id",
        "location",
        "user_agent",
        *([F.when(F.col("_title").isNull(), F.col("song")).alias("open_title")] if open_titles else []),
        *source,
        *([PLAY_DATE] if in_order else []),
    )


def with_songplay_ids(rows: DataFrame, base: int = 0) -> DataFrame:
    """Fact rows with dense surrogate ids from ``base``, in the declared column order."""
    return assign_identity(rows, base, "songplay_id").select(*SONGPLAYS.names)


def dim_users(events: DataFrame) -> DataFrame:
    """Users from each user's latest event on any page; all events tied at that ts are kept."""
    latest = latest_per_key(events.select("user_id", "ts", "first_name", "last_name", "gender", "level"), "user_id", "ts")
    return latest.select(*USERS.names)


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows with a song id."""
    return songs.where(F.col("song_id").isNotNull()).select(*SONGS.names).distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist rows with an artist id; an artist with two spellings appears twice."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct event ts (deduplicated before the calendar parts are derived)."""
    ts = events.select(F.col("ts").alias("start_time")).distinct()
    return ts.select("start_time", *calendar_parts("start_time")).select(*TIME.names)


def latest_events(events: DataFrame) -> DataFrame:
    """One row per user from their latest event: greatest ts, then session_id, then item_in_session.

    Returns the columns of ``users`` and those three. Computed as a single grouped ``max`` over a struct
    ordered by those keys, so each task sends one candidate per user (skew-safe).
    """
    order = ["ts", "session_id", "item_in_session"]
    best = F.max(F.struct(*order, "first_name", "last_name", "gender", "level")).alias("_best")
    return events.where("user_id is not null").groupBy("user_id").agg(best).select(*USERS.names[:1], *[f"_best.{c}" for c in [*USERS.names[1:], *order]])


def current_users(events: DataFrame) -> DataFrame:
    """One row per user, as in their latest event."""
    return latest_events(events).select(*USERS.names)


def source_star_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged events and songs read straight from a source folder (lazy, unchecked)."""
    return (
        staged_events(read_table(spark, source_dir, EVENT_LOG)),
        staged_songs(read_table(spark, source_dir, SONG_RECORDS)),
    )




# Equivalent DuckDB SQL over the raw event_log and song_records tables; the tests compare it with
# the Spark jobs.

STAGED_EVENTS_CTE = """e AS (SELECT artist, auth, first_name, gender, item_in_session, last_name, length, level, location,
  method, page, registration, session_id, song, status, ts, user_agent,
  CASE WHEN user_id = '' THEN NULL ELSE CAST(user_id AS INTEGER) END AS user_id FROM event_log)"""

DIM_USERS_SQL = f"""
WITH {STAGED_EVENTS_CTE},
m AS (SELECT user_id, max(ts) AS ts FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT e.user_id, e.first_name, e.last_name, e.gender, e.level FROM e JOIN m ON e.user_id = m.user_id AND e.ts = m.ts
"""

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_records WHERE artist_id IS NOT NULL
"""

DIM_TIME_SQL = """
WITH t AS (SELECT DISTINCT ts FROM event_log),
d AS (SELECT ts, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS d FROM t)
SELECT ts AS start_time, CAST(((ts % 86400000) + 86400000) % 86400000 // 3600000 AS SMALLINT) AS hour,
       CAST(day(d) AS SMALLINT) AS day, CAST(week(d) AS SMALLINT) AS week, CAST(month(d) AS SMALLINT) AS month,
       CAST(year(d) AS SMALLINT) AS year, CAST(dayofweek(d) AS SMALLINT) AS weekday FROM d
"""
