"""Credited plays, payouts and shared accounts against SQL and brute-force versions."""

import collections
import math
import random

from starmart.plans import concurrency, credits
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

SRC = data_dir("sf0.01")
EVENT = "session_id int, item_in_session int, page string, ts bigint, user_id string, level string, song string, artist string, length double"
SONG = "title string, song_id string, artist_id string, artist_name string, duration double"


def test_credits_and_payouts_equal_sql(spark):
    for job, sql in ((credits.credit_plays, credits.CREDIT_PLAYS_SQL), (credits.artist_payouts, credits.ARTIST_PAYOUTS_SQL)):
        assert_same_rows([tuple(r) for r in job(spark, SRC).collect()], duckdb_rows(SRC, sql))


def test_play_takes_the_song_that_fits_best(spark):
    songs = [
        ("A", "S3", "R1", "Ann", 100.0), ("A", "S2", "R2", "Bob", 200.0), ("A", "S2", None, "Bob", 200.0), ("A", "S1", "R3", "Cy", math.nan),
        ("A", None, "R9", "Ann", 100.0), (None, "S8", "R8", "Ann", 1.0), ("B", "S5", None, "Di", None), ("B", "S4", "R4", "Di", math.inf),
    ] * 2
    plays = [("A", "Ann", 200.0), ("A", "Eve", 199.0), ("A", None, None), ("A", "Eve", math.nan), ("B", None, 3.0), ("a", "Ann", 1.0), (None, "Ann", 1.0)]
    want = [("S3", "R1", 3), ("S2", "R2", 3), ("S1", "R3", 3), ("S1", "R3", 3), ("S4", "R4", 2), (None, None, 0), (None, None, 0)]
    events = spark.createDataFrame([(1, i, "NextSong", 0, "7", "paid", *p) for i, p in enumerate(plays)] * 2 + [(1, 99, "Home", 0, "7", "paid", None, None, None)], EVENT)
    for limit in (1000, 0):  # a broadcast catalogue and a shuffled one
        got = credits.credited_plays(events, spark.createDataFrame(songs, SONG), max_broadcast_rows=limit).collect()
        assert [(r.song_id, r.artist_id, r.n_songs) for r in sorted(got, key=lambda r: r.item_in_session)] == want
    (month,) = {r.month.isoformat() for r in credits.payouts(credits.credited_plays(events, spark.createDataFrame(songs, SONG))).collect()}
    assert month == "1970-01-01"


def shared_by_hand(plays):
    """Look at every stretch between two moments where something starts or ends."""
    out = {}
    by_user = collections.defaultdict(set)
    for user, session, ts, n in plays:
        if user and n is not None and 0 < n < math.inf:
            by_user[user].add((session, ts, ts + 1000 * n))
    for user, spans in by_user.items():
        moments = sorted({t for _, a, b in spans for t in (a, b)})
        streams = [(len({s for s, a, b in spans if a <= t < b}), (after - t) / 1000) for t, after in zip(moments, moments[1:])]
        seconds = sum(length for n, length in streams if n > 1)
        if seconds >= 1:
            out[user] = (round(seconds, 6), max(n for n, _ in streams))
    return out


def test_shared_accounts(spark):
    pick = random.Random(3)
    plays = [(pick.choice("12345"), pick.randrange(12), pick.randrange(60_000) * 1000, pick.choice([0.25, 200.125, 9000.5, 0.0, -1.0, None, math.nan, math.inf])) for _ in range(500)]
    plays += [("6", 1, 0, 10.0), ("6", 2, 9000, 5.0), ("7", 1, 0, 10.0), ("7", 2, 9001, 5.0), ("8", 1, 0, 10.0), ("8", 2, 10_000, 5.0), ("", 1, 0, 50.0), ("", 2, 0, 50.0)]
    plays += [("9", 1, 3_599_000, 7203.0), ("9", 2, 3_600_000, 2.0), ("9", 2, 3_600_500, 0.5)]
    events = spark.createDataFrame([(s, i, "NextSong", ts, u, "free", "x", "y", n) for i, (u, s, ts, n) in enumerate(plays)] * 2, EVENT)
    got = {r.user_id: (round(r.shared_seconds, 6), r.max_streams) for r in concurrency.simultaneous_listening(events).collect()}
    want = shared_by_hand([p for p in plays if p[3] is None or not math.isnan(p[3])])
    assert got == want and want["6"] == (1.0, 2) and want["9"] == (2.0, 2) and not {"7", "8", ""} & set(want)
    assert concurrency.simultaneous_listening(events.limit(0)).collect() == []
    assert concurrency.shared_accounts(spark, SRC).count() > 0
