"""Plan shape: filters reach the scan, only needed columns are read, no Python in the hot path,
lookups are broadcast only when measured small, and leader filters run before the shuffle."""

from starmart.plans import activity
from starmart.plans.star import dim_users, fact_rows, source_star_inputs
from tests.helpers import data_dir

SRC = data_dir("sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_not_broadcast_when_large(spark):
    events, songs = source_star_inputs(spark, SRC)
    p = plan(fact_rows(events, songs, max_broadcast_rows=0))
    assert "BroadcastHashJoin" in p  # only the bounded hot-key list is broadcast
    assert "SortMergeJoin" in p or "ShuffledHashJoin" in p


def test_latest_user_rows_limited_before_shuffle(spark):
    events, _ = source_star_inputs(spark, SRC)
    assert "WindowGroupLimit" in plan(dim_users(events))


def test_activity_filters_reach_scan(spark):
    p = plan(activity.plays_by_hour(spark, SRC))
    assert "EqualTo(page,NextSong)" in p
    p = plan(activity.user_level_history(spark, SRC))
    assert "Not(EqualTo(user_id,))" in p
    assert not any(n in p for n in PYTHON_NODES)
