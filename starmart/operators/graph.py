"""Iterative graph algorithms as DataFrame joins and aggregations, with lineage cut by checkpoints.

* **Connected components** of items linked through shared groups (artists linked by a session that
  played both) link each item to its group's least item, so a group with m items costs m edges, not
  m^2 pairs, and contract those links to stars; rounds stop when no link changes.
* **PageRank** by power iteration over weighted edges normalised per source; nodes without out-edges
  spread their rank evenly; iteration stops when no rank moves more than the tolerance.

Every round's state is checkpointed to the shared folder, so a lost executor recomputes one round
and the plan does not grow with the number of rounds. Ranks are never broadcast, as that would send all of
them through the driver in every round.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.identity import assign_identity, stable_copy

log = logging.getLogger(__name__)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the least node of each linked node's connected component.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are linked to
    the least node it sees. The distance to that node halves, so a long chain settles in a number of
    rounds that grows with the logarithm of its length. Rows with a null end are left out.
    """
    hi, lo = F.greatest(F.col(a), F.col(b)).alias("_hi"), F.least(F.col(a), F.col(b)).alias("_lo")
    edges = stable_copy(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(hi, lo).distinct())
    last, rounds = None, 0
    while True:
        both = edges.union(edges.select("_lo", "_hi")).toDF("_u", "_v")
        least = both.groupBy("_u").agg(F.min("_v").alias("_m")).select("_u", F.least("_u", "_m").alias("_m"))
        large = both.where("_v > _u").join(least, "_u").select(F.col("_v").alias("_hi"), F.col("_m").alias("_lo")).distinct()
        root = large.groupBy("_hi").agg(F.min("_lo").alias("_m"))
        small = large.join(root, "_hi").where("_lo <> _m").select(F.col("_lo").alias("_hi"), F.col("_m").alias("_lo"))
        edges = stable_copy(small.union(root).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_hi", "_lo").cast("decimal(38,0)"))).first()
        rounds += 1
        if state == last:
            break
        last = state
    log.info("components settled in %d rounds", rounds)
    return edges.union(edges.select("_lo", "_lo").distinct()).toDF("node", "component")


def bipartite_components(edges: DataFrame, item: str, group: str) -> DataFrame:
    """(item, component): the least item id of each item's connected component.

    ``edges`` holds (item, group) pairs; two items are linked when they share a group. Each item is
    linked to its group's least item, which gives the same components as linking all pairs.
    """
    e = edges.select(F.col(item).alias("_i"), F.col(group).alias("_g")).where(F.col("_i").isNotNull() & F.col("_g").isNotNull()).distinct()
    first = e.groupBy("_g").agg(F.min("_i").alias("_first"))
    found = connected_components(e.join(first, "_g"), "_i", "_first")
    items = e.select("_i").distinct()
    return items.join(found, F.col("_i") == F.col("node"), "left").select(
        F.col("_i").alias(item), F.coalesce("component", "_i").alias("component")
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tol: float = 1e-12,
) -> DataFrame:
    """(node, rank) by power iteration. ``nodes`` has ``node``; ``edges`` has ``src``, ``dst``,
    ``weight`` (weights are normalised per source here).

    Edges are stored by source and stay where they are; each round brings the ranks to them. Nodes are numbered,
    so that rounds move numbers only."""
    names = assign_identity(nodes.select("node").distinct(), 0, "_id").checkpoint()
    v = names.select(F.col("_id").alias("node"))
    n = v.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = lambda df, c: df.join(names.select(F.col("node").alias(c), "_id"), c).drop(c).withColumnRenamed("_id", c)
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    trans = numbered(numbered(trans, "dst"), "src").repartition(parts, "src").checkpoint()
    has_out = numbered(out_w, "src").select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = v.join(has_out, "node", "left").select(
        "node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint()
    dangling = ranks.agg(F.sum(F.when(~F.col("_has_out"), F.col("rank")))).first()[0] or 0.0
    for i in count():
        spread = trans.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src").groupBy("dst").agg(
            F.sum(F.col("_p") * F.col("rank")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(spread.withColumnRenamed("dst", "node").hint("shuffle_hash"), "node", "left")
            .select(
                "node",
                "_has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_old"),
            )
            .checkpoint()
        )
        # one pass gives the largest change and the rank held by nodes without out-edges
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("_has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        delta, dangling = stats["delta"], stats["dangling"] or 0.0
        ranks = new.drop("_old")
        if delta is not None and delta <= tol:
            log.info("pagerank settled after %d iterations", i + 1)
            break
    return ranks.withColumnRenamed("node", "_id").join(names, "_id").select("node", "rank")
