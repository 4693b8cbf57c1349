"""Operators against brute-force versions on small generated rows."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators.graph import bipartite_components, pagerank
from starmart.operators.identity import assign_identity, stable_copy
from starmart.operators.joins import lookup_join
from starmart.operators.sequence import gap_sessions, value_runs
from starmart.plans.star import fact_rows, source_star_inputs
from tests.helpers import data_dir


def plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_join_equals_broadcast_join(spark):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None)], "id int, k string"
    )
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("k9", 5)], "rk string, v int")
    a = lookup_join(left, right, "k", "rk", "left", max_broadcast_rows=10)
    b = lookup_join(left, right, "k", "rk", "left", max_broadcast_rows=0, salt_buckets=4, max_hot_keys=5, min_hot_rows=1)
    assert "_salt" in plan_text(lookup_join(left, right, "k", "rk", "left", max_broadcast_rows=0, max_hot_keys=5, min_hot_rows=1))
    assert bag(a) == bag(b)
    assert a.count() == 200 * 2 + 100 + 1  # hot rows fan out to two matches; NULL key kept once


def test_stored_copies_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffles()
    copy = stable_copy(spark.range(1000).repartition(5, "id"))
    for _ in range(50):  # files are removed in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before and copy.count() == 1000


def test_fact_rows_same_either_join_strategy(spark):
    events, songs = source_star_inputs(spark, data_dir("sf0.001"))
    assert bag(fact_rows(events, songs)) == bag(fact_rows(events, songs, max_broadcast_rows=0))


def test_identity_is_dense_and_distinct(spark):
    df = spark.range(0, 1003, numPartitions=5).withColumn("x", F.col("id") % 7)
    ids = [r.sid for r in assign_identity(df, 100, "sid").collect()]
    assert sorted(ids) == list(range(100, 1103))
    seen = []

    def reserve(n):  # stands in for an id reservation: records the count and starts at 7
        seen.append(n)
        return 7

    ids = [r.sid for r in assign_identity(df.where("x > 0"), reserve, "sid").collect()]
    assert seen == [len(ids)] and sorted(ids) == list(range(7, 7 + len(ids)))


def brute_runs(rows, gap=None):
    """rows: (key, ts, seq, value) -> {(key, run_start_ts, run_start_seq): count}."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        start = None
        prev = None
        for r in rs:
            brk = prev is None or (r[1] - prev[1] > gap if gap is not None else r[3] != prev[3])
            if brk:
                start = (r[1], r[2])
            out[(k, start)] = out.get((k, start), 0) + 1
            prev = r
    return out


def test_runs_match_brute_force_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(4):
        t = 0
        for s in range(300 if k == 0 else 40):
            t += rnd.choice([0, 1, 5, 30, 31, 200, 2000])
            rows.append((f"u{k}", t, s, rnd.choice(["free", "paid"]) if rnd.random() < 0.2 else ("paid" if k % 2 else "free")))
    df = spark.createDataFrame(rows, "k string, ts bigint, seq int, v string")
    from starmart.operators.sequence import mark_runs

    runs = mark_runs(df, "k", ["ts", "seq"], ["ts", "v"], lambda p, c: ~c["v"].eqNullSafe(p["v"]), bucket_ms=50)
    got = {(r.k, (r._run.ts, r._run.seq)): r.n for r in runs.groupBy("k", "_run").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == brute_runs(rows)
    gaps = mark_runs(df, "k", ["ts", "seq"], ["ts"], lambda p, c: (c["ts"] - p["ts"]) > 30, bucket_ms=50)
    got = {(r.k, (r._run.ts, r._run.seq)): r.n for r in gaps.groupBy("k", "_run").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == brute_runs(rows, gap=30)
    assert gap_sessions and value_runs


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"a{rnd.randrange(40)}", rnd.randrange(30)) for _ in range(60)] + [("lonely", 99)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for a, g in edges:
        by_group.setdefault(g, []).append(a)
        find(a)
    for members in by_group.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in parent:
        comps.setdefault(find(a), []).append(a)
    want = {a: min(ms) for ms in comps.values() for a in ms}
    got = bipartite_components(spark.createDataFrame(edges, "a string, g int"), "a", "g").collect()
    assert {r.a: r.component for r in got} == want


def test_pagerank_matches_dense_power_iteration(spark):
    nodes = ["a", "b", "c", "d"]
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "c", 1.0)]  # d has no out-edges
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dang = r[out == 0].sum()
        new = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dang / n)
        if np.abs(new - r).max() <= 1e-12:
            r = new
            break
        r = new
    got = pagerank(
        spark.createDataFrame([(v,) for v in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double"),
    ).collect()
    got = {x.node: x.rank for x in got}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-10


def test_pagerank_sends_no_ranks_through_the_driver(spark, monkeypatch):
    real = F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: pytest.fail("ranks are broadcast") if "rank" in df.columns else real(df))
    ranks = pagerank(spark.range(3).toDF("node"), spark.createDataFrame([(0, 1, 1.0), (1, 0, 1.0)], "src long, dst long, weight double"), tol=1e-3)
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9


def test_append_by_position_and_by_name(spark):
    from starmart.schema import ARTISTS
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "positional")
    wh.create([ARTISTS])
    # the alias typo below is harmless because the insert is positional
    typo = spark.createDataFrame([("AR1", "Ava", None, 1.0, 2.0)], "artist_id string, name string, location string, latitude double, longtitude double")
    assert wh.append(ARTISTS, typo, by_position=True) == 1
    reordered = spark.createDataFrame([(3.0, 4.0, "Oslo", "Dee", "AR2")], "longitude double, latitude double, location string, name string, artist_id string")
    assert wh.append(ARTISTS, reordered) == 1
    assert sorted(tuple(r) for r in wh.read(ARTISTS).collect()) == [("AR1", "Ava", None, 1.0, 2.0), ("AR2", "Dee", "Oslo", 4.0, 3.0)]


def test_hot_keys_are_bounded(spark):
    from starmart.operators.joins import hot_keys

    # one key holds a third of the rows, the rest are spread thinly
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string")
    for limit in (1, 3, 50):
        keys = {r._hot_key for r in hot_keys(df, "k", max_hot_keys=limit).collect()}
        assert len(keys) <= limit
        assert ("hot" in keys) == (limit >= 3)  # a third of the rows is hot once three keys may be
    assert hot_keys(df, "k", max_hot_keys=50, min_rows=5000).count() == 0
