"""Mix the sources of a corpus by temperature: choose weights, then a training order that meets them."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join

CELLS = 1024  # a source's documents are cut to its budget in two steps of this many cells
BLOCKS = 256
NO_SOURCE = "(none)"


def n_tokens(text: Column) -> Column:
    """Words separated by blanks, tabs and line ends."""
    parts = F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), r"[\x20\x09-\x0D]+", -1)
    return (F.size(parts) - 2).cast("long")


def entropy(shares: list[float]) -> float:
    """Entropy in bits."""
    return -sum(p * math.log2(p) for p in shares if p > 0)


def tempered(tokens: list[int], exponent: float) -> list[float]:
    """Shares proportional to token counts raised to ``exponent``; sources without tokens get none."""
    largest = max(tokens, default=0)
    powers = [(t / largest) ** exponent if t else 0.0 for t in tokens]
    return [p / sum(powers) for p in powers] if largest else powers


def bisect(good: Callable[[float], bool], low: float = 0.0, high: float = 1.0, steps: int = 60) -> float:
    """The smallest exponent for which ``good`` holds, if it holds from some point up to ``high``."""
    if good(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if good(middle) else (middle, high)
    return high


def choose_exponent(tokens: list[int], max_repeats: float, min_entropy: float | None = None) -> float:
    """Exponent between 0 (equal weights) and 1 (natural weights).

    The smallest one for which no source is read over ``max_repeats`` times as often as another, or, if
    ``min_entropy`` is given and allows a larger one, the largest whose weights still have that many bits.
    """
    spread = lambda x: [w / t for w, t in zip(tempered(tokens, x), tokens) if t] or [1.0]
    least = bisect(lambda x: max(spread(x)) <= max_repeats * min(spread(x)))
    return least if min_entropy is None else max(least, bisect(lambda x: entropy(tempered(tokens, x)) < min_entropy))


def _place(copy: int | Column, row: str = "") -> Column:
    """Place of a document in the permutation for one copy, from 0 to CELLS * CELLS - 1."""
    return F.pmod(F.xxhash64(f"{row}doc_id", f"{row}text", F.lit(copy) if isinstance(copy, int) else copy), F.lit(CELLS * CELLS))


def mixing_plan(docs: DataFrame, work_dir: str, max_repeats: float, min_entropy: float | None, budget: int | None) -> DataFrame:
    """One row per source: _source, weight, epochs, full (complete epochs) and cut.

    ``cut`` ends the last, partial epoch: documents placed before it are read once more. It comes from
    token sums over the cells of a permutation, first coarse, then inside the cell where the source's
    budget runs out. The driver receives one row per source.
    """
    spark = docs.sparkSession
    place = _place(-1)
    cells = docs.groupBy(F.coalesce("source", F.lit(NO_SOURCE)).alias("_source"), place.alias("place")).agg(F.sum(n_tokens(F.col("text"))).alias("n"))
    cells.write.parquet(f"{work_dir}/cells")
    cells = spark.read.parquet(f"{work_dir}/cells")
    totals = cells.groupBy("_source").agg(F.sum("n").alias("n")).orderBy("_source").collect()
    tokens = [r.n for r in totals]
    weights = tempered(tokens, choose_exponent(tokens, max_repeats, min_entropy))
    total = max((t / w for t, w in zip(tokens, weights) if t), default=0.0) if budget is None else float(budget)
    plan = []
    for r, weight in zip(totals, weights):
        epochs = round(total * weight / r.n, 9) if r.n else 1.0  # texts without words cost nothing
        plan.append((r._source, weight, epochs, int(epochs), (epochs - int(epochs)) * r.n))
    sources = spark.createDataFrame(plan, "_source string, weight double, epochs double, full int, rest double")

    def first_over(sums: DataFrame, name: str) -> DataFrame:
        """Per source, the first cell at whose end the running sum passes ``rest``, and the sum before it."""
        order = Window.partitionBy("_source").orderBy(name)
        running = sums.withColumn("sum", F.sum("n").over(order))
        passed = running.where(F.col("sum") > F.col("rest")).groupBy("_source").agg(F.min(F.struct(F.col(name), (F.col("sum") - F.col("n")).alias("before"))).alias("_x"))
        return passed.select(F.col("_source").alias("_s"), F.col(f"_x.{name}").alias(name), F.col("_x.before").alias("before"))

    with_rest = cells.join(sources.select("_source", "rest"), "_source")
    coarse = with_rest.groupBy("_source", "rest", F.floor(F.col("place") / CELLS).alias("cell")).agg(F.sum("n").alias("n"))
    edge = first_over(coarse, "cell")
    inside = with_rest.join(edge, (F.col("_source") == F.col("_s")) & (F.floor(F.col("place") / CELLS) == F.col("cell")))
    fine = first_over(inside.select("_source", (F.col("rest") - F.col("before")).alias("rest"), "place", "n"), "place")
    cut = F.when(F.col("rest") > 0, F.coalesce("place", F.lit(CELLS * CELLS))).otherwise(0)
    return sources.join(fine, F.col("_source") == F.col("_s"), "left").select("_source", "weight", "epochs", "full", cut.alias("cut"))


def mix_sources(docs: DataFrame, work_dir: str, max_repeats: float = 2.0, min_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """A training order for ``docs`` (``doc_id``, ``text``, ``source`` and any other columns).

    Sources get weights proportional to their token counts raised to an exponent, which is bisected to
    meet a repetition limit or a target entropy (see ``choose_exponent``). By default the budget is the smallest
    that reads every document at least once; a smaller one, in tokens, leaves documents out. Returns the
    columns of ``docs`` with weight, copy (from 0), block and position, one row per reading: every block
    holds the sources in their weights, and each copy of a source is a permutation of its own. A null
    source is a source of its own; a null or empty text counts no tokens and is read as often as its
    source; repeated rows are read as often as each other; an empty table gives an empty order. Columns of
    ``docs`` named like the new ones are replaced, so an order can be mixed again.
    """
    plan = mixing_plan(docs, work_dir, max_repeats, min_entropy, budget)
    names = [c for c in docs.columns if c.lower() not in ("weight", "copy", "block", "position")]
    keyed = docs.select(F.struct(*names).alias("row"), F.coalesce("source", F.lit(NO_SOURCE)).alias("_key"))
    rows = lookup_join(keyed, plan, "_key", "_source", how="inner")
    copies = F.col("full") + F.when(_place(-1, "row.") < F.col("cut"), 1).otherwise(0)
    rows = rows.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    length = F.when(F.col("copy") == F.col("full"), F.col("epochs") - F.col("full")).otherwise(1.0)
    share = (F.col("copy") + length * _place(F.col("copy"), "row.") / (CELLS * CELLS)) / F.col("epochs")
    return rows.select(
        "row.*", "weight", "copy", F.least(F.floor(share * BLOCKS), F.lit(BLOCKS - 1)).cast("int").alias("block"), F.xxhash64("row.doc_id", "copy", F.lit("position")).alias("position")
    )
