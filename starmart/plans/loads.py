"""Loading the raw JSON batch: event lines through the path list, song documents by key name.

Strict loads are all or nothing. Lenient loads append the good rows to staging and write the bad ones,
unchanged and with the rule they break, to a quarantine table next to staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import EVENT_QUARANTINE, SONG_QUARANTINE, STAGING_EVENTS, STAGING_SONGS
from starmart.session import shared_dir
from starmart.sources.json_records import (
    bad_rows,
    cached,
    classify,
    good_rows,
    key_paths,
    path_list,
    require_all_good,
)
from starmart.sources.raw_files import line_numbers
from starmart.sources.tables import EVENT_JSON, JSON_PATHS, SONG_JSON, read_table
from starmart.sources.warehouse import Warehouse

EVENT_KEEP = ("object_key", "line_no")
SONG_KEEP = ("object_key",)


def classify_event_lines(event_json: DataFrame, paths: list[str]) -> DataFrame:
    """Every raw event line, typed as staging_events, with ``_reason`` NULL when the line is good."""
    return classify(event_json, "line", STAGING_EVENTS, paths, keep=EVENT_KEEP)


def classify_song_docs(song_json: DataFrame) -> DataFrame:
    """Every raw song document, typed as staging_songs by key name, with ``_reason``."""
    return classify(song_json, "body", STAGING_SONGS, key_paths(STAGING_SONGS), keep=SONG_KEEP)


def event_quarantine(classified: DataFrame) -> DataFrame:
    return line_numbers(bad_rows(classified, EVENT_KEEP, "line"), classified).select(*EVENT_QUARANTINE.names)


def song_quarantine(classified: DataFrame) -> DataFrame:
    return bad_rows(classified, SONG_KEEP, "body").select(*SONG_QUARANTINE.names)


def load_event_lines(wh: Warehouse, event_json: DataFrame, json_paths: DataFrame, *, strict: bool) -> tuple[int, int]:
    """Append event lines to staging_events. Returns (rows appended, lines quarantined).

    Strict: any bad line raises and nothing is written. Lenient: bad lines go to quarantine.
    """
    paths = path_list(json_paths)
    classified = cached(classify_event_lines(event_json, paths))
    try:
        if strict:
            require_all_good(classified, STAGING_EVENTS)
            return wh.append(STAGING_EVENTS, good_rows(classified, STAGING_EVENTS)), 0
        n_good = wh.append(STAGING_EVENTS, good_rows(classified, STAGING_EVENTS))
        n_bad = wh.append(EVENT_QUARANTINE, event_quarantine(classified), check=False)
        return n_good, n_bad
    finally:
        classified.unpersist()


def load_song_docs(wh: Warehouse, song_json: DataFrame, *, strict: bool) -> tuple[int, int]:
    """Append song documents to staging_songs. Returns (rows appended, documents quarantined)."""
    classified = cached(classify_song_docs(song_json))
    try:
        if strict:
            require_all_good(classified, STAGING_SONGS)
            return wh.append(STAGING_SONGS, good_rows(classified, STAGING_SONGS)), 0
        n_good = wh.append(STAGING_SONGS, good_rows(classified, STAGING_SONGS))
        n_bad = wh.append(SONG_QUARANTINE, song_quarantine(classified), check=False)
        return n_good, n_bad
    finally:
        classified.unpersist()


def good_event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The good lines of the raw event batch, typed as staging_events (lazy, nothing written)."""
    paths = path_list(read_table(spark, source_dir, JSON_PATHS))
    return good_rows(classify_event_lines(read_table(spark, source_dir, EVENT_JSON), paths), STAGING_EVENTS)


def event_lines_with_quarantine(wh: Warehouse, event_json: DataFrame, json_paths: DataFrame, *, with_file: bool = False) -> DataFrame:
    """The good event lines, after the bad ones were written to the quarantine table of ``wh``.

    ``with_file`` adds the file that each came from as ``source_file``.

    Lines that are already there, from an earlier attempt at the same batch, are not added again.
    The parsed batch is checkpointed, so each line is parsed for both only once."""
    shared_dir(wh.spark)
    classified = classify_event_lines(event_json, path_list(json_paths)).checkpoint()
    wh.create([EVENT_QUARANTINE])
    new = event_quarantine(classified).join(wh.read(EVENT_QUARANTINE).select("object_key", "line_no"), ["object_key", "line_no"], "left_anti")
    wh.append(EVENT_QUARANTINE, new.select(*EVENT_QUARANTINE.names), check=False)
    return good_rows(classified, STAGING_EVENTS, ["object_key"] if with_file else []).withColumnRenamed("object_key", "source_file")


def song_docs_with_quarantine(wh: Warehouse, song_json: DataFrame) -> DataFrame:
    """The good song documents, after the bad ones were written to the quarantine table of ``wh``, once."""
    shared_dir(wh.spark)
    classified = classify_song_docs(song_json).checkpoint()
    wh.create([SONG_QUARANTINE])
    new = song_quarantine(classified).join(wh.read(SONG_QUARANTINE).select("object_key"), "object_key", "left_anti")
    wh.append(SONG_QUARANTINE, new.select(*SONG_QUARANTINE.names), check=False)
    return good_rows(classified, STAGING_SONGS)


def good_song_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The good raw song documents, typed as staging_songs (lazy, nothing written)."""
    return good_rows(classify_song_docs(read_table(spark, source_dir, SONG_JSON)), STAGING_SONGS)


# Jobs over a source folder.


def load_event_lines_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all event lines or none; raises ``BadInput`` when the batch holds a bad line."""
    wh = Warehouse.fresh(spark, "event-lines-strict")
    wh.create([STAGING_EVENTS])
    load_event_lines(wh, read_table(spark, source_dir, EVENT_JSON), read_table(spark, source_dir, JSON_PATHS), strict=True)
    return wh.read(STAGING_EVENTS)


def load_event_lines_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the good event lines into staging_events; bad lines go to quarantine."""
    wh = Warehouse.fresh(spark, "event-lines-lenient")
    wh.create([STAGING_EVENTS, EVENT_QUARANTINE])
    load_event_lines(wh, read_table(spark, source_dir, EVENT_JSON), read_table(spark, source_dir, JSON_PATHS), strict=False)
    return wh.read(STAGING_EVENTS)


def quarantine_event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw event lines that break the staging rules, with the rule each breaks."""
    paths = path_list(read_table(spark, source_dir, JSON_PATHS))
    return event_quarantine(classify_event_lines(read_table(spark, source_dir, EVENT_JSON), paths))


def load_song_docs_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all song documents or none; raises ``BadInput`` when the batch holds a bad document."""
    wh = Warehouse.fresh(spark, "song-docs-strict")
    wh.create([STAGING_SONGS])
    load_song_docs(wh, read_table(spark, source_dir, SONG_JSON), strict=True)
    return wh.read(STAGING_SONGS)


def load_song_docs_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the good song documents into staging_songs; bad documents go to quarantine."""
    wh = Warehouse.fresh(spark, "song-docs-lenient")
    wh.create([STAGING_SONGS, SONG_QUARANTINE])
    load_song_docs(wh, read_table(spark, source_dir, SONG_JSON), strict=False)
    return wh.read(STAGING_SONGS)


def quarantine_song_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw song documents that break the staging rules, with the rule each breaks."""
    return song_quarantine(classify_song_docs(read_table(spark, source_dir, SONG_JSON)))


DAY_MS = 86_400_000


def batch_opened_ms(event_json: DataFrame) -> F.Column:
    """Epoch ms of the UTC day the batch opened: the earliest date named in its file keys."""
    day = F.to_date(F.regexp_extract(F.col("object_key"), r"(\d{4}-\d{2}-\d{2})", 1))
    return F.unix_date(F.min(day)).cast("bigint") * F.lit(DAY_MS)


def late_lines(good: DataFrame, opened_ms: F.Column, lateness_ms: int = DAY_MS) -> DataFrame:
    """Good lines whose ts is more than ``lateness_ms`` before the batch opened, per UTC day of ts."""
    from starmart.functions.calendar import utc_date

    late = good.where(F.col("ts") < opened_ms - F.lit(lateness_ms))
    return late.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.count_if(F.col("page") == "NextSong").alias("plays")
    )


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the raw event batch much older than the batch, counted by the day they happened."""
    event_json = read_table(spark, source_dir, EVENT_JSON)
    paths = path_list(read_table(spark, source_dir, JSON_PATHS))
    good = good_rows(classify_event_lines(event_json, paths), STAGING_EVENTS)
    opened = event_json.agg(batch_opened_ms(event_json)).first()[0]
    if opened is None:
        return late_lines(good.where(F.lit(False)), F.lit(0))
    return late_lines(good, F.lit(opened))


# Equivalent DuckDB SQL, generated from the declared layouts; the tests compare it with the Spark
# jobs. The event path list is read from the json_paths table and rewritten from $['key'] to
# DuckDB's $."key" form.


def _typed_sql(spec, texts: list[str]) -> tuple[list[str], str, str]:
    """Typed column expressions, a type-failure test and a length-failure test over text columns."""
    sql_type = {"int": "INTEGER", "bigint": "BIGINT", "smallint": "SMALLINT", "double": "DOUBLE", "string": "VARCHAR"}
    typed, type_bad, length_bad = [], [], []
    for c, t in zip(spec.columns, texts):
        kind = c.dtype.simpleString()
        if kind == "string":
            typed.append(f"{t} AS {c.name}")
            if c.max_bytes is not None:
                length_bad.append(f"coalesce(strlen({t}) > {c.max_bytes}, false)")
            continue
        cast = f"TRY_CAST({t} AS {sql_type[kind]})"
        if kind in ("int", "bigint", "smallint"):
            ok = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND {cast} IS NOT NULL)"
        else:
            ok = f"({cast} IS NOT NULL)"
        typed.append(f"CASE WHEN {t} = '' THEN NULL ELSE {cast} END AS {c.name}")
        type_bad.append(f"coalesce({t} <> '' AND NOT {ok}, false)")
    return typed, " OR ".join(type_bad) or "false", " OR ".join(length_bad) or "false"


def _classified_sql(spec, source: str, text_col: str, keep: list[str], path_exprs: list[str]) -> str:
    texts = [f"_t{i}" for i in range(len(spec.columns))]
    typed, type_bad, length_bad = _typed_sql(spec, texts)
    extract = ",\n    ".join(f"CASE WHEN _obj THEN json_extract_string({text_col}, {p}) END AS {t}" for p, t in zip(path_exprs, texts))
    return f"""
raw AS (SELECT {', '.join(keep)}, {text_col}, coalesce(json_valid({text_col}), false)
               AND json_type(CASE WHEN json_valid({text_col}) THEN {text_col} END) = 'OBJECT' AS _obj FROM {source}),
ext AS (SELECT *,
    {extract}
  FROM raw),
cls AS (SELECT {', '.join(keep)}, {text_col}, {', '.join(typed)},
  CASE WHEN NOT _obj THEN 'malformed' WHEN {type_bad} THEN 'type' WHEN {length_bad} THEN 'length' END AS reason
  FROM ext)"""


_EVENT_PATHS = [
    f"(SELECT regexp_replace(json_path, '^\\$\\[''(.*)''\\]$', '$.\"\\1\"') FROM json_paths WHERE position = {i + 1})"
    for i in range(len(STAGING_EVENTS.columns))
]
_EVENT_CLASSIFIED = "WITH " + _classified_sql(STAGING_EVENTS, "event_json", "line", ["object_key", "line_no"], _EVENT_PATHS).strip()
_SONG_CLASSIFIED = "WITH " + _classified_sql(
    STAGING_SONGS, "song_json", "body", ["object_key"], [f"'$.\"{c.name}\"'" for c in STAGING_SONGS.columns]
).strip()

QUARANTINE_EVENT_LINES_SQL = f"{_EVENT_CLASSIFIED}\nSELECT object_key, line_no, line, reason FROM cls WHERE reason IS NOT NULL"
LOAD_EVENT_LINES_LENIENT_SQL = f"{_EVENT_CLASSIFIED}\nSELECT {', '.join(STAGING_EVENTS.names)} FROM cls WHERE reason IS NULL"
QUARANTINE_SONG_DOCS_SQL = f"{_SONG_CLASSIFIED}\nSELECT object_key, body, reason FROM cls WHERE reason IS NOT NULL"
LOAD_SONG_DOCS_LENIENT_SQL = f"{_SONG_CLASSIFIED}\nSELECT {', '.join(STAGING_SONGS.names)} FROM cls WHERE reason IS NULL"

LATE_EVENT_REPORT_SQL = f"""{_EVENT_CLASSIFIED},
opened AS (SELECT min(CAST(regexp_extract(object_key, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)) AS d FROM event_json),
good AS (SELECT * FROM cls WHERE reason IS NULL)
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS event_date, count(*) AS late_lines,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM good, opened WHERE ts < (epoch(CAST(opened.d AS TIMESTAMP)) * 1000 - 86400000) GROUP BY 1
"""

UPSERT_DIM_USERS_SQL = f"""{_EVENT_CLASSIFIED},
events AS (
  SELECT CASE WHEN user_id = '' THEN NULL ELSE CAST(user_id AS INTEGER) END AS user_id, ts, session_id, item_in_session,
         first_name, last_name, gender, level, 0 AS src FROM event_log
  UNION ALL
  SELECT user_id, ts, session_id, item_in_session, first_name, last_name, gender, level, 1 FROM cls WHERE reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST,
                  item_in_session DESC NULLS LAST, src DESC, first_name DESC, last_name DESC, gender DESC, level DESC) AS rn
           FROM events WHERE user_id IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1
"""
