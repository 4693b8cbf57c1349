"""Tables change in one step: readers see the old or the new rows wherever a write stops."""

import pytest

from starmart.plans.upsert import append_fact, upsert_by_key, upsert_fact
from starmart.schema import SONGPLAYS, SONGS
from starmart.sources import files
from starmart.sources.warehouse import Warehouse

DAY = 86_400_000
FACT = "start_time bigint, user_id int, level string, song_id string, artist_id string, session_id int, location string, user_agent string"


def fact(spark, plays):
    return spark.createDataFrame([(day * DAY + 5, 1, "free", song, "A", session, "x", "y") for day, session, song in plays], FACT)


def seen(spark, wh):
    """What another reader finds: (day, session, song), sorted."""
    rows = Warehouse(spark, wh.root).read(SONGPLAYS).collect()
    assert len({r.songplay_id for r in rows}) == len(rows)
    return sorted((r.start_time // DAY, r.session_id, r.song_id) for r in rows)


OLD = [(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (2, 1, "d"), (3, 1, "e")]
BATCH = [(1, 1, "new"), (2, 1, "new"), (2, 1, "new"), (4, 9, "new")]
NEW = sorted([(1, 2, "c"), (3, 1, "e"), *BATCH])


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["reserve_ids", "read", "prepare", "write_marker NEXT", "write_marker MANIFEST", "after"])
@pytest.mark.parametrize("late", [False, True])
def test_upsert_stopped_anywhere(spark, monkeypatch, step, late):
    """The run stops before or after the named step; what it leaves is whole, and the next run finishes it."""
    wh = Warehouse.fresh(spark, "stopped")
    wh.create([SONGPLAYS])
    append_fact(wh, fact(spark, OLD))
    with monkeypatch.context() as patch:
        name, _, marker = step.partition(" ")
        owner = files if marker else wh
        if step != "after":
            real = getattr(owner, name)

            def stop(*args, **kwargs):
                if marker and not args[1].endswith(marker):
                    return real(*args, **kwargs)
                if late:
                    real(*args, **kwargs)
                raise Stopped

            patch.setattr(owner, name, stop)
            with pytest.raises(Stopped):
                upsert_fact(wh, fact(spark, BATCH))
        else:
            upsert_fact(wh, fact(spark, BATCH))
    published = step == "after" or (step.endswith("MANIFEST") and late)
    assert seen(spark, wh) == (NEW if published else OLD)
    again = Warehouse(spark, wh.root)
    upsert_fact(again, fact(spark, BATCH))
    assert seen(spark, wh) == NEW


def test_prepared_change_of_an_older_table_is_dropped(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "older")
    wh.create([SONGPLAYS])
    append_fact(wh, fact(spark, OLD))
    publish = wh.publish
    monkeypatch.setattr(wh, "publish", lambda *a: None)
    upsert_fact(wh, fact(spark, BATCH))
    monkeypatch.setattr(wh, "publish", publish)
    wh.append(SONGPLAYS, wh.read(SONGPLAYS).limit(0))  # another write in between
    append_fact(wh, fact(spark, [(9, 9, "z")]))
    assert seen(spark, wh) == sorted([*OLD, (9, 9, "z")])


def test_replaced_files_are_removed(spark):
    wh = Warehouse.fresh(spark, "removed")
    wh.create([SONGPLAYS])
    append_fact(wh, fact(spark, OLD))
    upsert_fact(wh, fact(spark, BATCH))
    assert wh.remove_replaced(SONGPLAYS) == 2 and wh.remove_replaced(SONGPLAYS) == 0
    assert seen(spark, wh) == NEW


def test_key_upsert_rewrites_only_touched_buckets(spark):
    wh = Warehouse.fresh(spark, "buckets")
    wh.create([SONGS])
    rows = lambda ids, title: spark.createDataFrame([(i, title, "A", 2000, 1.0) for i in ids], "song_id string, title string, artist_id string, year smallint, duration double")
    wh.append(SONGS, rows([f"S{i}" for i in range(200)] + ["S7"], "old"))
    before = wh.manifest(SONGS)["parts"]
    for _ in range(2):
        assert upsert_by_key(wh, SONGS, rows(["S7", "S7", "T1"], "new")) == 3
        got = sorted((r.song_id, r.title) for r in wh.read(SONGS).collect())
        assert got == sorted([(f"S{i}", "old") for i in range(200) if i != 7] + [("S7", "new"), ("S7", "new"), ("T1", "new")])
    after = wh.manifest(SONGS)["parts"]
    assert len(before) == 32 and 1 <= sum(before[p] != after[p] for p in before) <= 2
    assert upsert_by_key(wh, SONGS, rows([], "new").limit(0)) == 0 and wh.manifest(SONGS)["parts"] == after
