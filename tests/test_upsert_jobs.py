"""Upsert jobs on the real tables against a brute-force version computed in Python."""

import pytest
from pyspark.sql import functions as F
from starmart.plans.loads import event_lines_with_quarantine, good_event_lines, good_song_docs, quarantine_event_lines
from starmart.plans.star import fact_rows, source_star_inputs
from starmart.plans.upsert import append_fact, upsert_fact, upsert_users, withdraw_file
from starmart.schema import CURRENT_USERS, EVENT_QUARANTINE, SONGPLAYS
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse
from tests.helpers import data_dir

SRC = data_dir("sf0.001")
DAY = 86_400_000


def key(r):
    return (r.session_id, r.start_time)


def cols(r):
    return tuple(r)[1:] if "songplay_id" in r.asDict() else tuple(r)


@pytest.fixture(scope="module")
def expected(spark):
    events, songs = source_star_inputs(spark, SRC)
    old = fact_rows(events, songs).collect()
    batch = fact_rows(good_event_lines(spark, SRC), songs.unionByName(good_song_docs(spark, SRC))).collect()
    keys = {key(r) for r in batch}
    assert batch and any(key(r) in keys for r in old)  # the batch both replaces and adds rows
    return old, sorted([tuple(r) for r in old if key(r) not in keys] + [tuple(r) for r in batch], key=repr)


def check(result, expected_rows, n_old):
    rows = result.collect()
    assert sorted((cols(r) for r in rows), key=repr) == expected_rows
    ids = [r.songplay_id for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    return rows


def test_bad_lines_are_quarantined_once(spark):
    wh = Warehouse.fresh(spark, "quarantine")
    for _ in range(2):
        good = event_lines_with_quarantine(wh, read_table(spark, SRC, "event_json"), read_table(spark, SRC, "json_paths"))
    bag = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert bag(good) == bag(good_event_lines(spark, SRC))
    assert bag(wh.read(EVENT_QUARANTINE)) == bag(quarantine_event_lines(spark, SRC))


def test_users_are_merged_by_their_latest_event(spark):
    """Late events change nothing, ties go to the new batch, and only the buckets of its users are rewritten."""
    schema = "user_id int, ts long, session_id int, item_in_session int, first_name string, last_name string, gender string, level string"
    event = lambda user, ts, item, level: (user, ts, 1, item, "Ann", "Lee", "F", level)
    merge = lambda *rows: upsert_users(wh, spark.createDataFrame(list(rows), schema))
    users = lambda: {r.user_id: r.level for r in wh.read(CURRENT_USERS).collect()}
    wh = Warehouse.fresh(spark, "users")
    wh.create([CURRENT_USERS])
    merge(*[event(u, 100, 5, "free") for u in range(60)], event(0, 90, 9, "paid"), event(None, 999, 0, "paid"))
    assert users() == dict.fromkeys(range(60), "free")
    before = wh.manifest(CURRENT_USERS)["parts"]
    batch = [event(1, 99, 9, "paid"), event(2, 100, 5, "paid"), event(3, 100, 6, "paid"), event(77, 1, 0, "paid"), event(4, 100, None, "paid")]
    for _ in range(2):
        assert merge(*batch) == 3
        assert users() == dict.fromkeys(range(60), "free") | {2: "paid", 3: "paid", 77: "paid"}
    after = wh.manifest(CURRENT_USERS)["parts"]
    assert 1 <= sum(after[part] != before.get(part) for part in after) <= 3
    assert merge(event(None, 1, 0, "paid")) == 0 and len(users()) == 61


def test_withdraw_a_file(spark, tmp_path):
    """Three files, the second with plays of its own, plays of the third file, and changed old plays."""
    play = lambda session, ts, level, file=None: (ts, 7, level, None, None, session, "here", "app", None, file)
    columns = "start_time long, user_id int, level string, song_id string, artist_id string, session_id int, location string, user_agent string, open_title string, source_file string"
    old = [play(1, 5, "free"), play(1, 5, "free"), play(2, DAY, "free"), play(3, DAY, "free"), play(4, 9, "free"), play(9, 8 * DAY, "free")]
    files = {
        "a": [play(4, 9, "paid", "a")],
        "b": [play(1, 5, "paid", "b"), play(2, DAY, "paid", "b"), play(3, DAY, "free", "b"), play(5, 3 * DAY, "paid", "b")],
        "c": [play(2, DAY, "paid", "c"), play(2, DAY, "paid", "c"), play(6, DAY, "paid", "c")],
    }
    wh = Warehouse(spark, str(tmp_path))
    wh.create([SONGPLAYS])
    append_fact(wh, spark.createDataFrame(old, columns))
    before = wh.read(SONGPLAYS).collect()
    upsert_fact(wh, spark.createDataFrame(sum(files.values(), []), columns))
    left = dict(files)
    for name in ("b", "c", "a"):
        stored = {r.songplay_id: r for r in wh.read(SONGPLAYS).collect()}
        assert withdraw_file(wh, name) == len(left.pop(name))
        batch = [tuple(r[:8]) for rows in left.values() for r in rows]
        keys = {(r[5], r[0]) for r in batch}
        rows = wh.read(SONGPLAYS).collect()
        assert sorted(map(repr, map(cols, rows))) == sorted(map(repr, batch + [r[:8] for r in old if (r[5], r[0]) not in keys]))
        assert len({r.songplay_id for r in rows}) == len(rows) and all(stored.get(r.songplay_id, r) == r for r in rows)
        serial = wh.manifest(SONGPLAYS)["serial"]
        assert withdraw_file(wh, name) == 0 and wh.manifest(SONGPLAYS)["serial"] == serial
    assert sorted(rows) == sorted(before)
    upsert_fact(wh, spark.createDataFrame(files["a"], columns))
    upsert_fact(wh, spark.createDataFrame(files["c"], columns))
    with pytest.raises(ValueError):
        withdraw_file(wh, "a")
