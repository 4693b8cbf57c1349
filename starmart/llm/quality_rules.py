"""Decide which documents to keep: countable rules first, then likeness to trusted text.

The likeness is a log-likelihood ratio between two multinomials over hashed words and word pairs: one
fitted on documents labelled as good, one on the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.spans import computed_once
from starmart.operators.joins import lookup_in_place

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
BUCKETS = 16384  # a power of two
PLACE_BITS = 28
LOWEST = 0.002  # share of trusted documents that may lie below the limit before the margin
FEWEST = 20  # held-back documents that a limit needs; the lowest of a few says little about others


def word_array(text: Column) -> Column:
    """Words of a text: runs of characters other than blanks, tabs and line ends."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _hashes(words: Column) -> Column:
    """64-bit hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(left: Column, hashes: Column, offset: int) -> Column:
    """Hash of each n-gram in ``left`` with the word ``offset`` places after its first."""
    size = F.greatest(F.size(hashes) - offset, F.lit(0))
    return F.zip_with(F.slice(left, 1, size), F.slice(hashes, offset + 1, size), lambda a, b: F.xxhash64(a, b))


def _neighbours(windows: Column, alike: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
    """The places of every two neighbours that are alike, as pairs; null for a null array."""
    pairs = F.transform(windows, lambda w, i: F.when(alike(w, F.get(windows, i + 1)), F.array(place(w), place(F.get(windows, i + 1)))))
    return F.filter(pairs, lambda p: p.isNotNull())


def trusted_documents(labels: DataFrame) -> DataFrame:
    """(_id, _fit): ids of all documents with quality 1 and not toxic. Three quarters are for fitting, the others
    set the limit."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select(F.col("doc_id").alias("_id")).distinct()
    return good.withColumn("_fit", F.pmod(F.xxhash64("_id", F.lit("fit")), F.lit(4)) > 0)


def ngram_weights(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(trusted share / corpus share) for every bucket.

    The corpus share counts every document, the trusted share those in ``trusted_ids``, which are sent to the
    texts. The trusted share is smoothed with one occurrence per bucket, spread like the corpus. The
    driver receives one row per bucket. Without trusted documents all weights are 0.
    """
    good = trusted_ids.where("_fit").select("_id", F.lit(1).alias("_good"))
    marked = lookup_in_place(docs.select("doc_id", "text"), good, "doc_id", "_id")
    single = computed_once(marked, ["_good"], _one=_hashes(word_array(F.col("text"))))
    grams = single.select("_good", F.explode(F.concat("_one", _joined(F.col("_one"), F.col("_one"), 1))).alias("_gram"))
    counts = grams.groupBy(F.col("_gram").bitwiseAND(F.lit(buckets - 1)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.count("_good").alias("n_good")
    )
    rows = counts.collect()
    total, trusted = sum(r.n for r in rows), sum(r.n_good for r in rows)
    weights = [0.0] * buckets
    if trusted:
        prior = float(buckets)
        for r in rows:
            share = r.n / total
            weights[r.bucket] = math.log((r.n_good + prior * share) / (trusted + prior) / share)
    return weights


def rule_counts(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Per row of ``docs`` (_row, doc_id, text): the counts that the rules use, and ``likeness``, the mean weight per n-gram."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(r"[^\x20\x09-\x0D]"), line))
    full = F.filter(lines, lambda line: line.isNotNull())
    out = computed_once(
        docs,
        ["_row", "doc_id"],
        _words=word_array(F.col("text")),
        n_symbols=(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        _lines=full,
    )
    words, table_size = F.col("_words"), len(weights)
    out = computed_once(
        out,
        ["_row", "doc_id", "n_symbols"],
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        _one=_hashes(words),
    )
    kept = ["_row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    out = computed_once(out, [*kept, "_one"], _two=_joined(F.col("_one"), F.col("_one"), 1))
    total = F.lit(0.0)
    for grams in ("_one", "_two"):
        total = F.aggregate(grams, total, lambda a, gram: a + F.get(table, gram.bitwiseAND(F.lit(table_size - 1)).cast("int")))
    out = computed_once(
        out,
        kept,
        likeness=F.coalesce(total / F.nullif(F.size("_one") + F.size("_two"), F.lit(0)), F.lit(0.0)),
        _three=_joined(F.col("_two"), F.col("_one"), 2),
    )
    # Windows are sorted by their hash's upper bits with the position below them, so equal ones become
    # neighbours. In texts of a million words, different windows can share these bits and stand between equal
    # ones; such texts are sorted by whole hashes. A repeated window, in order of position, then adds the
    # words that the one before it has not covered.
    three, placed, whole = F.col("_three"), F.col("_placed"), F.col("_whole")
    packed = F.transform(three, lambda h, i: h.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))
    sort = F.when(F.size(F.array_distinct(three)) < F.size(three), F.sort_array(packed)).otherwise(F.array().cast("array<bigint>"))
    out = computed_once(out, [*kept, "likeness", "_three"], _placed=sort)
    place = lambda w: w.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    near = lambda w, after: F.shiftrightunsigned(w.bitwiseXOR(after), PLACE_BITS) == 0
    equal = lambda w, after: F.get(three, place(w)) == F.get(three, place(after))
    mixed = F.size(_neighbours(placed, lambda w, after: near(w, after) & ~equal(w, after), place)) > 0
    sort = F.when(mixed, F.sort_array(F.transform(three, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))))
    out = computed_once(out, [*kept, "likeness", "_three", "_placed"], _whole=sort)
    by_hash = _neighbours(whole, lambda w, after: w["hash"] == after["hash"], lambda w: w["place"])
    repeated = F.coalesce(by_hash, _neighbours(placed, lambda w, after: near(w, after) & equal(w, after), place))
    repeated = F.array_distinct(F.flatten(repeated))
    covered = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, at: F.struct((at + 3).alias("end"), (a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n")),
        lambda a: a["n"],
    )
    return computed_once(out, [*kept, "likeness"], n_repeat_words=covered.cast("long"))


def likeness_limit(docs: DataFrame, trusted_ids: DataFrame, weights: list[float]) -> float:
    """The least likeness to keep: just under that of trusted documents which did not fit the weights.

    How far unseen text falls short depends on how much text was fitted, so the limit is measured: a low
    percentile of the held-back documents, less a quarter of its distance from their median. Equal values are
    counted first, to five decimals, so that few rows meet in one task. With fewer than FEWEST documents there is
    no limit, and the fixed rules decide alone."""
    ids = trusted_ids.where("not _fit").select("_id")
    held = lookup_in_place(docs.select(F.lit(0).alias("_row"), "doc_id", "text"), ids, "doc_id", "_id", "left_semi")
    values = rule_counts(held, weights).where("n_words >= 50").groupBy(F.round("likeness", 5).alias("likeness")).agg(F.count(F.lit(1)).alias("n"))
    likeness = values.agg(F.percentile("likeness", F.array(F.lit(LOWEST), F.lit(0.5)), F.col("n")).alias("p"), F.sum("n").alias("n")).first()
    if (likeness.n or 0) < FEWEST:
        return -math.inf
    low, median = likeness.p
    return low - 0.25 * (median - low)


def judge_quality(docs: DataFrame, labels: DataFrame, with_row: bool = False) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with counts, likeness and the verdict ``kept``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) names trusted documents. A document fails the fixed
    rules (``base_failed``) with under 50 words, or with over half of its words in repeated windows of
    three words. Others are kept if their likeness reaches
    the limit that trusted documents set. A null or empty text has
    no words and fails; repeated rows give repeated results. Other columns are ignored, unless
    ``with_row`` asks for the whole input row as ``row``.
    """
    rows = docs.select((F.struct("*") if with_row else F.lit(0)).alias("_row"), "doc_id", "text")
    trusted_ids = trusted_documents(labels)
    weights = ngram_weights(docs, trusted_ids)
    limit = likeness_limit(docs, trusted_ids, weights)
    counted = rule_counts(rows, weights)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    order = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order += [F.col("_row").alias("row")] if with_row else []
    return counted.select(*order, failed.alias("base_failed"), (~failed & (F.col("likeness") >= limit)).alias("kept"), "likeness")
