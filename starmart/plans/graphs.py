"""Graph reports over plays: artists connected through shared sessions, and songs ranked by how
listening flows from one title to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import bipartite_components, pagerank
from starmart.operators.joins import lookup_join
from starmart.operators.sequence import mark_runs
from starmart.plans.activity import events_once, is_play
from starmart.plans.star import named_plays, source_star_inputs, titled_songs
from starmart.sources.tables import EVENT_LOG, read_table


def coplay_components(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Artists linked when one session has fact rows for both, grouped into connected components.

    A play has a fact row for every artist of its title, so these are linked wherever the title was played. A
    session is then linked to the least artist of each title only, and not to all of them."""
    plays = named_plays(events).where("song is not null and session_id is not null").select("song", "session_id").distinct()
    played = plays.select(F.col("song").alias("_song")).distinct()
    artists = titled_songs(songs).where("_artist_id is not null").join(played, F.col("_title") == F.col("_song"), "left_semi")
    first = artists.groupBy("_title").agg(F.min("_artist_id").alias("artist_id"))
    in_session = lookup_join(plays, first, "song", "_title", "inner")
    group = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("name")).alias("group")
    edges = in_session.select("artist_id", group("session", "session_id")).union(artists.select("_artist_id", group("title", "_title")))
    comp = bipartite_components(edges, "artist_id", "group")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("artist_id", "component", "size")


def title_transitions(event_log: DataFrame) -> DataFrame:
    """(src, dst, weight): how often a session's play of ``src`` is followed by its next play, ``dst``.

    The next play is found per session in (ts, item_in_session) order with the chunked sequence
    operator, so a very long session is not sorted in one task.
    """
    plays = events_once(event_log, is_play()).select("session_id", "ts", "item_in_session", "song")
    marked = mark_runs(plays, "session_id", ["ts", "item_in_session"], ["song"], lambda prev, cur: F.lit(False))
    return (
        marked.where(F.col("song").isNotNull() & F.col("_next").isNotNull() & F.col("_next.song").isNotNull())
        .groupBy(F.col("song").alias("src"), F.col("_next.song").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def transition_rank(event_log: DataFrame, *, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    plays = events_once(event_log, is_play() & F.col("song").isNotNull())
    nodes = plays.select(F.col("song").alias("node")).distinct()
    ranks = pagerank(nodes, title_transitions(event_log), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("song"), "rank")


def artist_coplay_components(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = source_star_inputs(spark, source_dir)
    return coplay_components(events, songs)


def song_transition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return transition_rank(read_table(spark, source_dir, EVENT_LOG))


# Equivalent DuckDB SQL (the tests compare it with the Spark job): components by transitive closure
# over artist pairs that share a session.
ARTIST_COPLAY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT p.session_id, s.artist_id FROM event_log p JOIN song_records s ON s.title = p.song
  WHERE p.page = 'NextSong' AND s.artist_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.artist_id AS x, b.artist_id AS y FROM e a JOIN e b USING (session_id)),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
comp AS (SELECT x AS artist_id, min(y) AS component FROM reach GROUP BY x)
SELECT artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
