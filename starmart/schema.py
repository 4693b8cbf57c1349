"""Declared layouts of the seven star-schema tables and the side tables of the loaders.

Each table is a :class:`TableSpec`: ordered columns with a Spark type, whether the column is required
(``NOT NULL``), and an optional limit in UTF-8 bytes for strings. Parquet does not enforce these rules,
so :mod:`starmart.operators.quality` checks them before every write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
BIGINT = T.LongType()
SMALLINT = T.ShortType()
DOUBLE = T.DoubleType()

# Columns that only arrange a table's files: the UTC day of a play, and a hash of the key.
PLAY_DATE = "play_date"
BUCKET = "bucket"
BUCKETS = 32


@dataclass(frozen=True)
class Col:
    """One declared column: name, type, NOT NULL flag and string limit in bytes."""

    name: str
    dtype: T.DataType
    required: bool = False
    max_bytes: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A declared table: its columns in order, declared key, storage partition columns and hidden columns.

    Hidden columns are stored for the library's own use and never returned to readers."""

    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    hidden: tuple[Col, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


# Staging layout of app events, in the column order of the raw event log and of the JSON path list.
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Col("artist", STRING, max_bytes=200),
        Col("auth", STRING, max_bytes=30),
        Col("first_name", STRING, max_bytes=50),
        Col("gender", STRING, max_bytes=1),
        Col("item_in_session", INT),
        Col("last_name", STRING, max_bytes=100),
        Col("length", DOUBLE),
        Col("level", STRING, max_bytes=10),
        Col("location", STRING, max_bytes=200),
        Col("method", STRING, max_bytes=4),
        Col("page", STRING, max_bytes=20),
        Col("registration", DOUBLE),
        Col("session_id", INT),
        Col("song", STRING, max_bytes=200),
        Col("status", INT),
        Col("ts", BIGINT),
        Col("user_agent", STRING, max_bytes=200),
        Col("user_id", INT),
    ),
)

# Staging layout of song-catalogue records; JSON keys match these names exactly.
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Col("num_songs", INT),
        Col("artist_id", STRING, max_bytes=30),
        Col("artist_latitude", DOUBLE),
        Col("artist_longitude", DOUBLE),
        Col("artist_location", STRING, max_bytes=200),
        Col("artist_name", STRING, max_bytes=300),
        Col("song_id", STRING, max_bytes=30),
        Col("title", STRING, max_bytes=300),
        Col("duration", DOUBLE),
        Col("year", SMALLINT),
    ),
)

# The fact: one row per play and matching catalogue song. Stored partitioned by the UTC day of
# start_time so that an upsert rewrites only the days its batch touches.
SONGPLAYS = TableSpec(
    "songplays",
    (
        Col("songplay_id", BIGINT, required=True),
        Col("start_time", BIGINT, required=True),
        Col("user_id", INT),
        Col("level", STRING, required=True, max_bytes=10),
        Col("song_id", STRING, max_bytes=30),
        Col("artist_id", STRING, max_bytes=30),
        Col("session_id", INT, required=True),
        Col("location", STRING, required=True, max_bytes=200),
        Col("user_agent", STRING, required=True, max_bytes=200),
    ),
    key=("songplay_id",),
    partition_by=(PLAY_DATE,),
    hidden=(
        Col("open_title", STRING),  # the song a play names, while the catalogue has no such title
        Col("source_file", STRING),  # the raw file that delivered the play, if an upsert was told
        Col("song_list", BIGINT),  # the list that holds the songs of a row that stands for several
        Col("copies", INT),  # how many fact rows it stands for, with ids from its own on
    ),
)

# Songs that share a title. A stored play names its list, so that it is not stored once for each song.
SONG_LISTS = TableSpec(
    "song_lists",
    (
        Col("song_list", BIGINT, required=True),
        Col("place", INT, required=True),
        Col("song_id", STRING, max_bytes=30),
        Col("artist_id", STRING, max_bytes=30),
    ),
    key=("song_list", "place"),
)

USERS = TableSpec(
    "users",
    (
        Col("user_id", INT, required=True),
        Col("first_name", STRING, required=True, max_bytes=50),
        Col("last_name", STRING, required=True, max_bytes=100),
        Col("gender", STRING, required=True, max_bytes=1),
        Col("level", STRING, required=True, max_bytes=10),
    ),
    key=("user_id",),
)

# One row per user, with the place of the event it comes from, so that later events can be merged into it.
CURRENT_USERS = TableSpec(
    "current_users",
    USERS.columns,
    key=("user_id",),
    partition_by=(BUCKET,),
    hidden=(Col("ts", BIGINT), Col("session_id", INT), Col("item_in_session", INT)),
)

SONGS = TableSpec(
    "songs",
    (
        Col("song_id", STRING, required=True, max_bytes=30),
        Col("title", STRING, required=True, max_bytes=300),
        Col("artist_id", STRING, required=True, max_bytes=30),
        Col("year", SMALLINT, required=True),
        Col("duration", DOUBLE, required=True),
    ),
    key=("song_id",),
    partition_by=(BUCKET,),
)

ARTISTS = TableSpec(
    "artists",
    (
        Col("artist_id", STRING, required=True, max_bytes=30),
        Col("name", STRING, required=True, max_bytes=300),
        Col("location", STRING, max_bytes=200),
        Col("latitude", DOUBLE),
        Col("longitude", DOUBLE),
    ),
    key=("artist_id",),
    partition_by=(BUCKET,),
)

TIME = TableSpec(
    "time",
    (
        Col("start_time", BIGINT, required=True),
        Col("hour", SMALLINT, required=True),
        Col("day", SMALLINT, required=True),
        Col("week", SMALLINT, required=True),
        Col("month", SMALLINT, required=True),
        Col("year", SMALLINT, required=True),
        Col("weekday", SMALLINT, required=True),
    ),
    key=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
SPECS = {t.name: t for t in ALL_TABLES}

# Side tables written by the lenient loaders for input they set aside.
EVENT_QUARANTINE = TableSpec(
    "event_quarantine",
    (Col("object_key", STRING), Col("line_no", INT), Col("line", STRING), Col("reason", STRING)),
)
SONG_QUARANTINE = TableSpec(
    "song_quarantine",
    (Col("object_key", STRING), Col("body", STRING), Col("reason", STRING)),
)
