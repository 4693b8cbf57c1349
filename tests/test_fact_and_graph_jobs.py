"""Jobs whose ids are open or whose result is iterative, against SQL on all other columns or a
brute-force computation in Python."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from starmart.plans import graphs
from tests.helpers import data_dir

SRC = data_dir("sf0.001")
FACT_SQL = """
SELECT p.ts AS start_time, CASE WHEN p.user_id = '' THEN NULL ELSE CAST(p.user_id AS INTEGER) END AS user_id, p.level,
       s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
FROM event_log p LEFT JOIN (SELECT * FROM song_records WHERE title IS NOT NULL) s ON s.title = p.song
WHERE p.page = 'NextSong'
"""


def check_ids(rows):
    ids = [r.songplay_id for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)


def test_transition_rank_matches_power_iteration(spark):
    log = pq.read_table(f"{SRC}/event_log.parquet").to_pylist()
    once = {}
    for r in log:
        once[(r["session_id"], r["item_in_session"])] = r
    plays = sorted((r for r in once.values() if r["page"] == "NextSong"), key=lambda r: (r["session_id"], r["ts"], r["item_in_session"]))
    nodes = sorted({r["song"] for r in plays if r["song"] is not None})
    edges = Counter()
    for a, b in zip(plays, plays[1:]):
        if a["session_id"] == b["session_id"] and a["song"] is not None and b["song"] is not None:
            edges[(a["song"], b["song"])] += 1
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + r[out == 0].sum() / n)
        done = np.abs(new - r).max() <= 1e-12
        r = new
        if done:
            break
    got = {x.song: x.rank for x in graphs.song_transition_rank(spark, SRC).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9


def test_sessions_are_linked_to_titles_not_to_all_their_artists(spark, monkeypatch):
    """Twenty artists share a title that thirty sessions play: fifty links, not six hundred."""
    plays = [("NextSong", s, 1, "free", "Ko", s, "L", "U") for s in range(30)] + [("NextSong", 99, 1, "free", "Pe", 99, "L", "U")]
    events = spark.createDataFrame(plays, "page string, ts long, user_id int, level string, song string, session_id int, location string, user_agent string")
    songs = spark.createDataFrame([*[("Ko", "S", f"A{i:02}") for i in range(20)], ("Ko", "S", None), ("Pe", "S", "B"), ("Mo", "S", "C")], "title string, song_id string, artist_id string")
    real, seen = graphs.bipartite_components, []
    monkeypatch.setattr(graphs, "bipartite_components", lambda edges, *names: seen.append(edges.count()) or real(edges, *names))
    got = {tuple(r) for r in graphs.coplay_components(events, songs).collect()}
    assert got == {(f"A{i:02}", "A00", 20) for i in range(20)} | {("B", "B", 1)}
    assert seen == [30 + 20 + 2]
