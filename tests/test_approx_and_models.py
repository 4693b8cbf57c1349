"""Approximate reports stay within their stated error; learned scores beat chance on held-out users."""

from pyspark.sql import functions as F

from starmart.plans import approx, models
from starmart.plans.activity import events_once
from starmart.sources.tables import read_table
from tests.helpers import data_dir

SRC = data_dir("sf0.01")


def test_daily_users_within_five_percent(spark):
    log = read_table(spark, SRC, "event_log").where(F.col("user_id") != "")
    exact = {r[0]: r[1] for r in log.groupBy(F.to_date(F.timestamp_millis("ts"))).agg(F.count_distinct("user_id")).collect()}
    got = {r.event_date: r.approx_users for r in approx.approx_daily_users(spark, SRC).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_rank_bound(spark):
    plays = events_once(read_table(spark, SRC, "event_log"), F.col("page") == "NextSong")
    values = sorted(r[0] for r in plays.where(F.col("length").isNotNull()).select("length").collect())
    n = len(values)
    for r in approx.approx_play_length_quantiles(spark, SRC).collect():
        assert r.value in values
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_heavy_titles(spark):
    plays = events_once(read_table(spark, SRC, "event_log"), F.col("page") == "NextSong")
    n = plays.count()
    exact = {r.song: r["count"] for r in plays.where(F.col("song").isNotNull()).groupBy("song").count().collect()}
    got = {r.song: r.approx_plays for r in approx.approx_top_songs(spark, SRC).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[s] >= 0.009 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


def test_churn_and_upgrade_scores(spark):
    src = data_dir("sf0.1")
    for job, label, floor in ((models.churn_prediction, "churned", 0.70), (models.upgrade_propensity, "upgraded", 0.65)):
        rows = job(spark, src).collect()
        held = [(r.score, r[label]) for r in rows if not r.in_training]
        assert len(held) >= 0.3 * len(rows)
        assert all(0.0 <= r.score <= 1.0 for r in rows)
        assert auc(held) >= floor
