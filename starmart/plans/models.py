"""Learned user scores: churn risk and upgrade propensity, from activity before the event predicted.

Features are per-user aggregates of events strictly before the user's cutoff (the first event of the
outcome being predicted, or all events when it never happens): counts and per-session rates of app
pages, sessions, active days, listening time and span of activity. One grouped aggregation builds
them, with a map-side partial step, so a very active user costs no more than any other key.

Users are split into training and held-out rows by a hash of the user id (stable across runs, about
35% held out). A logistic regression (Spark ML, distributed training) learns from the training rows
only; every user is then scored with the probability of the positive class.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import is_known_user
from starmart.operators.joins import lookup_join
from starmart.sources.tables import EVENT_LOG, read_table

HELD_OUT_PERCENT = 35
# App pages counted per user as activity features (the outcome pages are never among them).
ACTIVITY_PAGES = (
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Home",
    "Help",
    "Settings",
    "Save Settings",
    "About",
    "Error",
    "Logout",
    "Upgrade",
    "Downgrade",
    "Submit Downgrade",
)


def _feature_name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def split_flag(user: Column, held_out_percent: int = HELD_OUT_PERCENT) -> Column:
    """True for training users: a stable hash of the id decides, never the label."""
    return F.pmod(F.xxhash64(user), F.lit(100)) >= held_out_percent


def activity_features(events: DataFrame, pages=ACTIVITY_PAGES) -> tuple[DataFrame, list[str]]:
    """Per-user activity features from ``events`` (already cut at each user's cutoff)."""
    aggs = [F.count_if(F.col("page") == p).cast("double").alias(_feature_name(p)) for p in pages]
    aggs += [
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count_distinct("session_id").cast("double").alias("n_sessions"),
        F.count_distinct(F.floor(F.col("ts") / 86_400_000)).cast("double").alias("n_days"),
        F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("length"))), F.lit(0.0)).alias("seconds"),
        ((F.max("ts") - F.min("ts")) / F.lit(86_400_000.0)).alias("span_days"),
    ]
    per_user = events.groupBy("user_id").agg(*aggs)
    rates = []
    for p in pages:
        name = _feature_name(p)
        rates.append((F.col(name) / F.greatest(F.col("n_sessions"), F.lit(1.0))).alias(name + "_per_session"))
        rates.append((F.col(name) / F.greatest(F.col("n_events"), F.lit(1.0))).alias(name + "_share"))
    per_user = per_user.select(
        "*",
        *rates,
        (F.col("n_events") / F.greatest(F.col("n_days"), F.lit(1.0))).alias("events_per_day"),
        (F.col("n_sessions") / F.greatest(F.col("span_days"), F.lit(1.0))).alias("sessions_per_day"),
    )
    return per_user, [c for c in per_user.columns if c != "user_id"]


def cut_before(events: DataFrame, outcome: Column) -> DataFrame:
    """Each user's events strictly before their first ``outcome`` event (all if none).

    The cutoffs (one row per user) join every event through the size-checked lookup join, so a
    very active user cannot overload one task.
    """
    first = events.where(outcome).groupBy(F.col("user_id").alias("_uid")).agg(F.min("ts").alias("_cutoff"))
    joined = lookup_join(events, first, "user_id", "_uid", "left")
    return joined.where(F.col("_cutoff").isNull() | (F.col("ts") < F.col("_cutoff"))).drop("_uid", "_cutoff")


def fit_and_score(labelled: DataFrame, feature_cols: list[str], label: str) -> DataFrame:
    """Train on ``in_training`` rows, score every row: (user_id, label, score, in_training)."""
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="_features", handleInvalid="keep").transform(
        labelled.na.fill(0.0, subset=feature_cols)
    )
    train = assembled.where(F.col("in_training")).withColumn("_y", F.col(label).cast("double"))
    model = LogisticRegression(featuresCol="_features", labelCol="_y", regParam=0.01, elasticNetParam=0.0, maxIter=100).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        "user_id", label, vector_to_array("probability")[1].alias("score"), "in_training"
    )


def churn_scores(event_log: DataFrame) -> DataFrame:
    events = event_log.where(is_known_user("user_id"))
    labels = events.groupBy("user_id").agg(F.max(F.col("page") == "Cancel Confirmation").alias("churned"))
    allowed = cut_before(events, F.col("page").isin("Cancel", "Cancel Confirmation")).where(
        ~F.col("page").isin("Cancel", "Cancel Confirmation") & (F.col("auth") != "Cancelled")
    )
    feats, cols = activity_features(allowed)
    labelled = labels.join(feats, "user_id", "left").withColumn("in_training", split_flag(F.col("user_id")))
    return fit_and_score(labelled, cols, "churned")


def upgrade_scores(event_log: DataFrame) -> DataFrame:
    events = event_log.where(is_known_user("user_id"))
    first_level = events.groupBy("user_id").agg(
        F.min_by("level", F.struct("ts", "session_id", "item_in_session")).alias("_first_level")
    )
    free_users = first_level.where(F.col("_first_level") == "free").select(F.col("user_id").alias("_uid"))
    of_free_users = lookup_join(events, free_users, "user_id", "_uid", "inner").drop("_uid")
    labels = of_free_users.groupBy("user_id").agg(F.max(F.col("page") == "Submit Upgrade").alias("upgraded"))
    allowed = cut_before(of_free_users, F.col("page") == "Submit Upgrade").where(F.col("page") != "Submit Upgrade")
    feats, cols = activity_features(allowed)
    labelled = labels.join(feats, "user_id", "left").withColumn("in_training", split_flag(F.col("user_id")))
    return fit_and_score(labelled, cols, "upgraded")


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_scores(read_table(spark, source_dir, EVENT_LOG))


def upgrade_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return upgrade_scores(read_table(spark, source_dir, EVENT_LOG))
