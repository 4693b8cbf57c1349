"""Late songs, erasure, orphans, title suggestions and peaks against brute-force versions."""

import collections
import glob
import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.plans import  concurrency, matching
from starmart.plans.loads import good_song_docs
from starmart.plans.star import  fact_rows
from starmart.plans.upsert import append_fact, attach_songs, upsert_fact
from starmart.schema import SONGPLAYS
from starmart.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

SRC = data_dir("sf0.001")


def bag(rows):
    return sorted(map(repr, rows))


EVENTS = "page string, ts bigint, user_id int, level string, song string, session_id int, location string, user_agent string"
SONGS = "title string, song_id string, artist_id string"
DAY = 86_400_000


def test_late_songs(spark):
    """Plays without a match take new songs, once; all others and their days stay as they are."""
    plays = [("NextSong", d * DAY, 1, "free", song, s, "x", "y") for s, (d, song) in enumerate([(1, "a"), (1, "late"), (1, "Late"), (2, "late"), (2, None), (3, "a"), (3, "null"), (4, "none")])]
    old = [("a", "S1", "A1"), ("null", None, None)]
    new = [("late", "S2", "A2"), ("late", "S2", "A2"), ("late", "S3", None), ("a", "S9", "A9"), ("null", "S9", "A9"), (None, "S9", "A9")]
    wh = Warehouse.fresh(spark, "late")
    wh.create([SONGPLAYS])
    append_fact(wh, fact_rows(spark.createDataFrame(plays, EVENTS), spark.createDataFrame(old, SONGS), open_titles=True))
    before = {r.session_id: r for r in wh.read(SONGPLAYS).collect()}
    parts = wh.manifest(SONGPLAYS)["parts"]
    docs = spark.createDataFrame(new, SONGS)
    assert attach_songs(wh, docs) == 2
    rows = wh.read(SONGPLAYS).collect()
    by_play = collections.defaultdict(list)
    for r in rows:
        by_play[r.session_id].append(r)
    assert len({r.songplay_id for r in rows}) == len(rows) == len(plays) + 4
    for s, play in enumerate(plays):
        if play[4] == "late":
            assert bag((r.song_id, r.artist_id) for r in by_play[s]) == bag([("S2", "A2"), ("S2", "A2"), ("S3", None)])
            assert before[s].songplay_id in {r.songplay_id for r in by_play[s]} and {r.start_time for r in by_play[s]} == {play[1]}
        else:
            assert by_play[s] == [before[s]]
    now = wh.manifest(SONGPLAYS)["parts"]
    assert {p for p in parts if parts[p] != now[p]} == {"play_date=1970-01-02", "play_date=1970-01-03"}
    assert attach_songs(wh, docs) == 0 and bag(wh.read(SONGPLAYS).collect()) == bag(rows)
    # an upsert keeps the waiting titles of the days that it rewrites
    batch = [("NextSong", 4 * DAY + 1, 1, "free", "none", 99, "x", "y")]
    upsert_fact(wh, fact_rows(spark.createDataFrame(batch, EVENTS), spark.createDataFrame(old, SONGS), open_titles=True))
    assert attach_songs(wh, spark.createDataFrame([("none", "S5", "A5")], SONGS)) == 1
    assert wh.read(SONGPLAYS).where("song_id = 'S5'").count() == 2


def test_suggested_titles(spark):
    pick = random.Random(2)
    make = lambda: " ".join("".join(pick.choice("aábc") for _ in range(pick.randint(1, 4))) for _ in range(pick.randint(0, 4)))
    titles = sorted({make() for _ in range(250)} | {"", " ", "A", "One More Time", "one more time "})
    songs = sorted({make() for _ in range(150)} | {f"{t}x" for t in titles} | {None, "a ", "ONE  MORE TIME", "one more tıme"} - set(titles), key=str)
    form = lambda t: {f"  {t.lower().strip(' ')}  "[i : i + 3] for i in range(len(t.strip(" ")) + 2)}
    want = {(s, t, len(form(s) & form(t)) / len(form(s) | form(t)), 3) for s in songs if s is not None for t in titles if 10 * len(form(s) & form(t)) >= 6 * len(form(s) | form(t))}
    missed = spark.createDataFrame([(s, 3) for s in songs], "song string, plays bigint")
    got = matching.suggest_titles(missed, spark.createDataFrame([(t,) for t in titles], "title string"))
    assert_same_rows([tuple(r) for r in got.collect()], sorted(want))
    assert len(want) > 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggested_titles_of_the_catalogue(spark, scale):
    src = data_dir(scale)
    assert_same_rows([tuple(r) for r in matching.suggest_song_matches(spark, src).collect()], duckdb_rows(src, matching.SUGGEST_SONG_MATCHES_SQL))


def peaks_by_hand(plays, step):
    """Look at every moment where something starts, and at every midnight."""
    spans = {(s, ts, math.ceil(ts + 1000 * n)) for s, ts, n in plays if n is not None and 0 < n < math.inf}
    moments = {ts for _, ts, _ in spans} | {d * DAY for _, a, b in spans for d in range(a // DAY, b // DAY + 1)}
    best = {}
    for t in sorted(moments):
        n = len({s for s, a, b in spans if a <= t < b})
        if n > best.get(t // DAY, (0, 0))[0]:
            best[t // DAY] = (n, t)
    return {d: v for d, v in best.items()}


def test_peak_streams(spark):
    pick = random.Random(8)
    plays = [(pick.randrange(25), pick.randrange(4 * DAY // 500) * 500, pick.choice([0.0005, 30.0, 900.25, 5000.0, 0.0, -3.0, None, math.nan, math.inf])) for _ in range(900)]
    plays += [(90, DAY - 1000, 1.0), (91, DAY, 1.0), (92, 20 * DAY, 90_000.0), (92, 20 * DAY, 90_000.0)]
    rows = [(s, i, "NextSong", ts, n) for i, (s, ts, n) in enumerate(plays)] * 2 + [(5, 9999, "Home", 40 * DAY, 9.0)]
    got = concurrency.peak_streams(spark.createDataFrame(rows, "session_id int, item_in_session int, page string, ts bigint, length double")).collect()
    want = peaks_by_hand([p for p in plays if p[2] is None or not math.isnan(p[2])], 1)
    assert {(r.event_date.toordinal() - 719163): (r.peak_streams, r.peak_ts) for r in got} == want and {20, 21} <= set(want)
    assert concurrency.peak_streams(spark.createDataFrame(rows[:0], "session_id int, item_in_session int, page string, ts bigint, length double")).select(F.col("event_date")).collect() == []


def test_few_titles_are_compared_in_full(spark):
    """Titles made of the same few syllables share many pieces; still, few pairs are left to compare."""
    pick = random.Random(3)
    syllables = ["ka", "mo", "tri", "shu", "lea", "bro"]
    title = lambda: "  " + " ".join("".join(pick.choice(syllables) for _ in range(pick.randint(1, 4))) for _ in range(3)) + "  "
    wanted, known = ({title() for _ in range(300)} for _ in range(2))
    parts = {t: {t[i : i + 3] for i in range(len(t) - 2)} for t in wanted | known}
    similar = {(a, b) for a in wanted for b in known if 10 * len(parts[a] & parts[b]) >= 6 * len(parts[a] | parts[b])}
    table = lambda forms: spark.createDataFrame([(f,) for f in sorted(forms)], "form string")
    ordered = matching.rarest_first(table(wanted | known))
    possible = {tuple(r) for r in matching.possible_pairs(table(wanted), table(known), ordered, 60).collect()}
    assert similar and similar <= possible and len(possible) < len(wanted) * len(known) / 10
    assert {(r.wanted, r.known) for r in matching.similar_forms(table(wanted), table(known)).collect()} == similar
