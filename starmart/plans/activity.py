"""App-activity reports over the event log.

An *event* is one (session_id, item_in_session) pair: about one delivery in two hundred is a repeat,
and repeats are exact copies, so counts deduplicate on that pair first (a hash aggregate with a
map-side partial step, so even a heavily repeated event collapses before the shuffle). A *play* is an
event on page 'NextSong'. A *user* is a non-empty text user id ('' marks logged-out events). Dates
and hours are UTC, computed from epoch milliseconds with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import iso_week_monday, utc_date, utc_hour, utc_weekday
from starmart.functions.text import is_known_user, platform_of
from starmart.operators.sequence import gap_sessions, value_runs
from starmart.sources.tables import EVENT_LOG, read_table

PLAY_PAGE = "NextSong"
ERROR_STATUS = 404
SESSION_GAP_MS = 1_800_000


def events_once(event_log: DataFrame, where: F.Column | None = None) -> DataFrame:
    """One row per (session_id, item_in_session): repeated deliveries removed.

    Repeats are exact copies, so a row filter gives the same result before or after the dedup;
    applying ``where`` first lets it reach the parquet scan and shrinks the shuffle.
    """
    rows = event_log if where is None else event_log.where(where)
    return rows.dropDuplicates(["session_id", "item_in_session"])


def is_play() -> F.Column:
    return F.col("page") == PLAY_PAGE


def known_user() -> F.Column:
    """The user id when it is non-empty, else NULL (for distinct counts of users)."""
    return F.when(is_known_user("user_id"), F.col("user_id"))


def listeners() -> F.Column:
    return F.count_distinct(known_user()).alias("listeners")


def listening_time(event_log: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play() & is_known_user("user_id"))
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds")
    )


def session_summaries(event_log: DataFrame) -> DataFrame:
    ev = events_once(event_log)
    return ev.groupBy("session_id").agg(
        F.max(known_user()).alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)).alias("seconds"),
    )


def plays_per_location(event_log: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play() & F.col("location").isNotNull())
    return plays.groupBy("location").agg(F.count(F.lit(1)).alias("plays"), listeners())


def platforms(event_log: DataFrame) -> DataFrame:
    ev = events_once(event_log, F.col("user_agent").isNotNull())
    return ev.groupBy(platform_of("user_agent").alias("platform")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(known_user()).alias("users")
    )


def pages(event_log: DataFrame) -> DataFrame:
    return events_once(event_log).groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(known_user()).alias("users")
    )


def error_rates(event_log: DataFrame) -> DataFrame:
    return (
        events_once(event_log)
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == ERROR_STATUS).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


def daily_users(event_log: DataFrame) -> DataFrame:
    """Distinct users per day, and per level; repeats cannot change distinct counts, so no dedup."""
    active = event_log.where(is_known_user("user_id"))
    return active.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
        F.count_distinct(F.when(F.col("level") == "free", F.col("user_id"))).alias("free_users"),
    )


def plays_per_level(event_log: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play())
    return plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), listeners())


def plays_per_hour(event_log: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play())
    return plays.groupBy(utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("plays"), listeners())


def plays_per_weekday(event_log: DataFrame) -> DataFrame:
    plays = events_once(event_log, is_play())
    counts = plays.groupBy(utc_weekday("ts").cast("int").alias("weekday")).agg(F.count(F.lit(1)).alias("plays"))
    total = counts.agg(F.sum("plays")).first()[0] or 0  # at most seven rows to add up
    return counts.withColumn("share", F.col("plays") / F.lit(total))


def upgrade_stages(event_log: DataFrame) -> DataFrame:
    """Users who were ever free, of them who saw the upgrade page, of them who submitted an upgrade."""
    per_user = (
        event_log.where(is_known_user("user_id"))
        .groupBy("user_id")
        .agg(
            F.max(F.col("level") == "free").alias("free"),
            F.max(F.col("page") == "Upgrade").alias("upgrade_page"),
            F.max(F.col("page") == "Submit Upgrade").alias("submitted"),
        )
    )
    counts = per_user.agg(
        F.count_if(F.col("free")).alias("free"),
        F.count_if(F.col("free") & F.col("upgrade_page")).alias("upgrade_page"),
        F.count_if(F.col("free") & F.col("upgrade_page") & F.col("submitted")).alias("submitted"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("users"))
                    for s in ("free", "upgrade_page", "submitted")
                ]
            )
        )
    )


def retention(event_log: DataFrame) -> DataFrame:
    """Weekly cohorts by first activity and how many members are active k weeks later."""
    active = event_log.where(is_known_user("user_id")).select("user_id", "ts")
    weeks = active.select("user_id", iso_week_monday("ts").alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("ts").alias("_first")).select(
        "user_id", iso_week_monday("_first").alias("cohort_week")
    )
    return (
        weeks.join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def registrations(event_log: DataFrame) -> DataFrame:
    rows = event_log.where(is_known_user("user_id") & F.col("registration").isNotNull())
    return rows.groupBy(utc_date(F.floor("registration")).alias("reg_date")).agg(
        F.count_distinct("user_id").alias("users")
    )


def repeated_events(event_log: DataFrame) -> DataFrame:
    return (
        event_log.groupBy("session_id", "item_in_session")
        .agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("session_id", "item_in_session", "ts", "copies")
    )


def level_history(event_log: DataFrame) -> DataFrame:
    """Each user's level as validity intervals, one row per run of unchanged level."""
    ev = events_once(event_log, is_known_user("user_id")).select(
        "user_id", "ts", "session_id", "item_in_session", "level"
    )
    runs = value_runs(ev, "user_id", ["ts", "session_id", "item_in_session"], "level")
    return runs.groupBy("user_id", "_run").agg(
        F.first("level").alias("level"),
        F.count(F.lit(1)).alias("events"),
        F.max_by(F.col("_next.ts"), F.struct("ts", "session_id", "item_in_session")).alias("valid_to"),
    ).select("user_id", "level", F.col("_run.ts").alias("valid_from"), "valid_to", "events")


def gap_windows(event_log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's events split into windows wherever more than ``gap_ms`` passes without an event."""
    ev = events_once(event_log, is_known_user("user_id")).select(
        "user_id", "ts", "session_id", "item_in_session", "page"
    )
    marked = gap_sessions(ev, "user_id", "ts", gap_ms, order=["ts", "session_id", "item_in_session"])
    return marked.groupBy("user_id", "_run").agg(
        F.min("ts").alias("window_start"),
        F.max("ts").alias("window_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
    ).drop("_run")


# Jobs over a source folder.


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EVENT_LOG)


def listening_time_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening_time(_log(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summaries(_log(spark, source_dir))


def plays_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_per_location(_log(spark, source_dir))


def platform_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return platforms(_log(spark, source_dir))


def page_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages(_log(spark, source_dir))


def error_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return error_rates(_log(spark, source_dir))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_users(_log(spark, source_dir))


def plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_per_level(_log(spark, source_dir))


def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_per_hour(_log(spark, source_dir))


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_per_weekday(_log(spark, source_dir))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return upgrade_stages(_log(spark, source_dir))


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention(_log(spark, source_dir))


def new_users_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return registrations(_log(spark, source_dir))


def duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_events(_log(spark, source_dir))


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_history(_log(spark, source_dir))


def sessionize_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return gap_windows(_log(spark, source_dir))


# Equivalent DuckDB SQL for the reports above, over the raw event_log table; the tests compare
# it with the Spark jobs.

_EVENTS = "ev AS (SELECT DISTINCT ON (session_id, item_in_session) * FROM event_log)"
_DATE = "(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER))"

LISTENING_TIME_PER_USER_SQL = f"""
WITH {_EVENTS}
SELECT user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS seconds
FROM ev WHERE page = 'NextSong' AND user_id <> '' GROUP BY user_id
"""

SESSION_SUMMARY_SQL = f"""
WITH {_EVENTS}
SELECT session_id, max(CASE WHEN user_id <> '' THEN user_id END) AS user_id, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS seconds
FROM ev GROUP BY session_id
"""

PLAYS_BY_LOCATION_SQL = f"""
WITH {_EVENTS}
SELECT location, count(*) AS plays, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
FROM ev WHERE page = 'NextSong' AND location IS NOT NULL GROUP BY location
"""

PLATFORM_BREAKDOWN_SQL = f"""
WITH {_EVENTS}
SELECT CASE WHEN contains(user_agent, 'iPhone') THEN 'iPhone' WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
            WHEN contains(user_agent, 'Windows') THEN 'Windows' ELSE 'Other' END AS platform,
       count(*) AS events, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM ev WHERE user_agent IS NOT NULL GROUP BY 1
"""

PAGE_COUNTS_SQL = f"""
WITH {_EVENTS}
SELECT page, count(*) AS events, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM ev GROUP BY page
"""

ERROR_RATE_BY_DAY_SQL = f"""
WITH {_EVENTS}
SELECT {_DATE} AS event_date, count(*) AS events, count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM ev GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DATE} AS event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users,
       count(DISTINCT CASE WHEN level = 'free' THEN user_id END) AS free_users
FROM event_log WHERE user_id <> '' GROUP BY 1
"""

PLAYS_BY_LEVEL_SQL = f"""
WITH {_EVENTS}
SELECT level, count(*) AS plays, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
FROM ev WHERE page = 'NextSong' GROUP BY level
"""

PLAYS_BY_HOUR_SQL = f"""
WITH {_EVENTS}
SELECT CAST((ts % 86400000) // 3600000 AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners
FROM ev WHERE page = 'NextSong' GROUP BY 1
"""

PLAYS_BY_WEEKDAY_SQL = f"""
WITH {_EVENTS}, c AS (SELECT CAST(dayofweek({_DATE}) AS INTEGER) AS weekday, count(*) AS plays
                     FROM ev WHERE page = 'NextSong' GROUP BY 1)
SELECT weekday, plays, plays / sum(plays) OVER () AS share FROM c
"""

UPGRADE_FUNNEL_SQL = """
WITH u AS (SELECT user_id, bool_or(level = 'free') AS f, bool_or(page = 'Upgrade') AS p,
                  bool_or(page = 'Submit Upgrade') AS s FROM event_log WHERE user_id <> '' GROUP BY user_id)
SELECT 'free' AS stage, count(*) FILTER (WHERE f) AS users FROM u
UNION ALL SELECT 'upgrade_page', count(*) FILTER (WHERE f AND p) FROM u
UNION ALL SELECT 'submitted', count(*) FILTER (WHERE f AND p AND s) FROM u
"""

WEEKLY_RETENTION_SQL = f"""
WITH a AS (SELECT user_id, {_DATE} AS d FROM event_log WHERE user_id <> ''),
w AS (SELECT DISTINCT user_id, CAST(d - CAST((dayofweek(d) + 6) % 7 AS INTEGER) AS DATE) AS week FROM a),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS users
FROM w JOIN c USING (user_id) GROUP BY ALL
"""

NEW_USERS_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(registration / 86400000) AS INTEGER) AS reg_date,
       count(DISTINCT user_id) AS users
FROM event_log WHERE user_id <> '' AND registration IS NOT NULL GROUP BY 1
"""

DUPLICATE_EVENTS_SQL = """
SELECT session_id, item_in_session, min(ts) AS ts, count(*) AS copies FROM event_log
GROUP BY session_id, item_in_session HAVING count(*) >= 2
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH {_EVENTS},
o AS (SELECT user_id, ts, level, row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS rn,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS prev
      FROM ev WHERE user_id <> ''),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY rn) AS run FROM o),
r AS (SELECT user_id, run, any_value(level) AS level, min(ts) AS valid_from, count(*) AS events, min(rn) AS first_rn
      FROM g GROUP BY user_id, run)
SELECT user_id, level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY first_rn) AS valid_to, events FROM r
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH {_EVENTS},
o AS (SELECT user_id, ts, page, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS gap,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS rn
      FROM ev WHERE user_id <> ''),
g AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY rn) AS w FROM o)
SELECT user_id, min(ts) AS window_start, max(ts) AS window_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM g GROUP BY user_id, w
"""
