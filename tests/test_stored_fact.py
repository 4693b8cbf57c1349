"""Fact rows that are stored: looked up in place, numbered without a copy, and replaced without moving what stays."""

import pytest

from starmart.operators.joins import lookup_in_place
from starmart.plans.star import fact_rows
from starmart.plans.upsert import KEY, append_fact, attach_songs, rows_kept, stored_rows, upsert_fact
from starmart.schema import SONGPLAYS
from starmart.sources.warehouse import Warehouse

EVENTS = "page string, ts long, user_id int, level string, song string, session_id int, location string, user_agent string"
SONGS = "title string, song_id string, artist_id string"
PLAYS = [("NextSong", 40_000_000 * i, i % 3, "free", ["Ko", "Pe", None, "Lu"][i % 4], i, "L", "U") for i in range(40)]
CATALOGUE = [*[("Ko", f"S{i}", f"A{i}") for i in range(30)], ("Pe", "S", None), ("Pe", "S", None), ("Mo", "S9", "A9"), (None, "S8", "A8")]


def bag(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("most", [1000, 7])
def test_stored_rows_are_not_moved_after_the_lookup(spark, tmp_path, most):
    events, songs = spark.createDataFrame(PLAYS, EVENTS), spark.createDataFrame(CATALOGUE, SONGS)
    rows = fact_rows(events, songs, open_titles=True, in_order=True, max_broadcast_rows=most)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan
    want = fact_rows(events, songs, open_titles=True)
    assert bag(rows.select(*want.columns)) == bag(want) and want.count() == 10 * 30 + 10 * 2 + 20

    wh = Warehouse(spark, str(tmp_path))
    wh.create([SONGPLAYS])
    assert append_fact(wh, rows, in_order=True) == 340
    assert sorted(r[0] for r in wh.read(SONGPLAYS).select("songplay_id").collect()) == list(range(340))
    # all keys recur, so the same rows replace the whole fact, whatever can be broadcast
    assert upsert_fact(wh, rows, in_order=True, max_broadcast_rows=most) == 340
    stored = wh.read(SONGPLAYS)
    assert sorted(r[0] for r in stored.select("songplay_id").collect()) == list(range(340, 680))
    names = [c for c in SONGPLAYS.names if c != "songplay_id"]
    assert bag(stored.select(*names)) == bag(want.select(*names))


@pytest.mark.parametrize("most", [1000, 12, 5, 1])
def test_rows_kept(spark, most):
    old = spark.createDataFrame([(i % 15, i % 15, i) for i in range(60)], "session_id int, start_time long, n int")
    batch = old.where("session_id < 10")
    assert sorted(r.n for r in rows_kept(old, batch, KEY, batch.count(), most).collect()) == [i for i in range(60) if i % 15 >= 10]


def test_lookup_in_parts_keeps_every_row(spark):
    left = spark.createDataFrame([(i, str(i % 7) if i % 5 else None) for i in range(70)], "n int, k string")
    right = spark.createDataFrame([(str(i % 5), i) for i in range(20)], "_k string, v int")
    want = left.join(right, left.k == right._k, "left")
    assert bag(lookup_in_place(left, right, "k", "_k", max_broadcast_rows=3)) == bag(want)


def test_a_play_is_stored_once(spark, tmp_path):
    """However many songs share its title; readers see a row with its own id for each song."""
    events, songs = spark.createDataFrame(PLAYS, EVENTS), spark.createDataFrame(CATALOGUE, SONGS)
    names = [c for c in SONGPLAYS.names if c != "songplay_id"]
    want = bag(fact_rows(events, songs).select(*names))
    wh = Warehouse(spark, str(tmp_path))
    wh.create([SONGPLAYS])
    assert append_fact(wh, stored_rows(wh, events, songs), in_order=True) == 340
    for start in (0, 340):
        fact, stored = wh.read(SONGPLAYS), wh.read(SONGPLAYS, keep_partitions=True)
        assert stored.count() == 40 and wh.counts([SONGPLAYS]).first().n_rows == 340
        assert bag(fact.select(*names)) == want
        assert sorted(r[0] for r in fact.select("songplay_id").collect()) == list(range(start, start + 340))
        if not start:
            assert upsert_fact(wh, stored_rows(wh, events, songs), in_order=True) == 340
    # ten plays of a title that was missing get four songs each, in two stored rows
    assert attach_songs(wh, spark.createDataFrame([("Lu", f"L{i}", "A") for i in range(4)], SONGS)) > 0
    assert wh.read(SONGPLAYS, keep_partitions=True).count() == 50
    ids = [r[0] for r in wh.read(SONGPLAYS).select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) == 340 + 30 and wh.read(SONGPLAYS).where("song_id like 'L%'").count() == 40
