"""Find benchmark questions in documents, also when their numbers, names or units were changed."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import windows
from starmart.operators.identity import stable_copy

WINDOW = 8
MIN_LITERALS = 4  # ordinary words that a template window needs besides its placeholders
MIN_COVERED = 13  # words of an item that must match in order, or MIN_SHARE of a shorter item
MIN_SHARE = 0.7
FEW_ITEMS = 5  # a window that more different items have, such as an instruction, does not tell them apart
MAX_SHARED_WINDOWS = 4_000_000  # benchmark hashes that are sent to every task as a filter, at most

# words that measure something
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons"
    " ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks"
    " month months year years c f degree degrees percent cent cents dollar dollars euro euros usd eur gbp kmh mph km/h m/s w kw kwh v hz".split()
)
MARKS = ".,;:!?\"'()"  # do not belong to a word at whose ends they stand
NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)


class _Tokens(dict):
    """Number of each word in tables of its placeholder or hash, exact hash, capital letter and sentence end."""

    SIZE = 500_000

    def __init__(self) -> None:
        self.codes, self.exact, self.capital, self.ends = (np.zeros(self.SIZE, kind) for kind in (np.uint64, np.uint64, bool, bool))

    def __missing__(self, word: str) -> int:
        core = re.sub(r"^\W+|\W+$", "", word)
        small = core.lower()
        if re.search(r"\d", core):
            code = 1
        elif small in UNITS:
            code = 2
        else:
            code = xxhash.xxh3_64_intdigest(small) | 4
        number = self[word] = len(self)
        self.codes[number] = code
        self.exact[number] = xxhash.xxh3_64_intdigest(word.strip(MARKS).lower() or word)
        self.capital[number] = code > 3 and core[:1].isupper()
        self.ends[number] = word.rstrip("\"')]")[-1:] in (".", "!", "?", ":")
        return number


_tokens = _Tokens()


def canonical(text: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of a text, their template, and their exact hashes.

    The template has placeholders 1 (number), 2 (unit), 3 (name) or a word's hash. A name is a capitalised word inside a sentence."""
    words, codes, exact, ended = (text or "").split(), [], [], True
    for part in range(0, len(words), _Tokens.SIZE // 2):
        some = words[part : part + _Tokens.SIZE // 2]
        if len(_tokens) + len(some) > _Tokens.SIZE:
            _tokens.clear()
        at = np.fromiter(map(_tokens.__getitem__, some), np.int64, len(some))
        starts, ended = np.concatenate([[ended], _tokens.ends[at[:-1]]]), _tokens.ends[at[-1]]
        exact.append(_tokens.exact[at])
        codes.append(np.where(_tokens.capital[at] & ~starts, NAME, _tokens.codes[at]))
    return (words, np.concatenate(codes), np.concatenate(exact)) if codes else (words, np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def all_windows(codes: np.ndarray, exact: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and kind of every window: as it stands (True), and as a template if it has enough ordinary words."""
    if len(codes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    literal = np.concatenate([[0], np.cumsum(codes > 3)])
    at = np.flatnonzero(literal[size:] - literal[:-size] >= MIN_LITERALS)
    n = len(codes) - size + 1
    return np.concatenate([np.arange(n), at]), np.concatenate([windows(exact, size), windows(codes, size)[at]]), np.arange(n + len(at)) < n


_ROWS = "id long, size int, at int, hash long, exact boolean, n_words int, slots array<string>"


def _window_rows(table: DataFrame, key: str, sizes: list[int] | None, known=None) -> DataFrame:
    """One row per window; ``slots`` are the values behind a template's placeholders. ``sizes`` None: one size that fits each text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("id", "size", "at", "hash", "exact", "n_words", "slots")}
            for row_id, text in zip(batch.column(key).to_pylist(), batch.column("text").to_pylist()):
                words, codes, plain = canonical(text)
                for size in sizes or [min(WINDOW, max(1, len(words)))]:
                    at, hashes, exact = all_windows(codes, plain, size)
                    if known is not None:
                        hit = known.value[np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)] == hashes if len(known.value) else np.zeros(len(hashes), bool)
                        at, hashes, exact = at[hit], hashes[hit], exact[hit]
                    for i, h, e in zip(at.tolist(), hashes.view(np.int64).tolist(), exact.tolist()):
                        slots = [words[j].strip(MARKS) for j in range(i, i + size) if codes[j] <= 3 and not e]
                        for k, v in zip(out, (row_id, size, i, h, e, len(words), slots)):
                            out[k].append(v)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), _KINDS)], names=list(out))

    return table.select(key, "text").mapInArrow(parse, _ROWS)


_KINDS = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.list_(pa.string()))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, n_covered, n_item_words,
    n_changed, consistent, n_exact and leaked.

    Windows of eight words, or of a shorter item's length, are joined on their hashes: as they stand, and
    as templates in which numbers, units and names are placeholders. A template window needs four ordinary
    words. Windows of a kind at the same distance belong together; they count if they cover 13 words of the
    item, or 70% of a shorter item, and hold a window that tells the item apart: one that at most FEW_ITEMS
    different items have, or else one that as few have as any of its own. So an instruction that opens many items is
    none of them. Documents and items meet by these windows first. ``consistent``: every value of the item stands for one value in the
    document throughout; ``n_changed`` of the values differ. ``n_exact`` words are covered word for word,
    0 if too few. Consistent and exact finds are leaks (``leaked``); others are other texts of the same
    form. An item of one or two words leaks wherever they stand. Null and empty texts contain nothing; rows
    that share a doc_id are looked at as one document.
    """
    spark = docs.sparkSession
    window = ["hash", "size", "exact"]
    texts = benchmark.select(F.col("item_id").alias("id"), F.md5("text").alias("_text")).distinct()
    items = _window_rows(benchmark, "item_id", None).where("id is not null").dropDuplicates(["id", "at", "hash", "exact"])
    shared_by = items.join(texts, "id").groupBy(*window).agg(F.count_distinct("_text").alias("_n"))
    fewest = F.min("_n").over(Window.partitionBy("id", "exact"))
    items = items.join(shared_by, window).withColumn("telling", F.col("_n") <= F.greatest(fewest, F.lit(FEW_ITEMS))).persist()
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    known = None
    if items.count() <= MAX_SHARED_WINDOWS:
        known = spark.sparkContext.broadcast(np.unique(items.select("hash").distinct().toArrow()["hash"].to_numpy().view(np.uint64)))
    found = stable_copy(_window_rows(docs, "doc_id", sizes or [WINDOW], known))
    items = items.select(*window, F.col("id").alias("item_id"), F.col("at").alias("_at"), F.col("n_words").alias("n_item_words"), F.col("slots").alias("_slots"), "telling")
    candidates = found.join(items.where("telling"), window).select("id", "item_id").distinct()
    wanted = candidates.join(items, "item_id").withColumnsRenamed({c: f"_{c}" for c in ("id", *window)})
    same = [F.col(c) == F.col(f"_{c}") for c in window]
    met = found.join(wanted, [F.col("id").eqNullSafe(F.col("_id")), *same])
    met = met.select("id", "size", "exact", "at", "slots", "item_id", "_at", "n_item_words", "_slots", "telling")
    pairs = F.arrays_zip(F.col("_slots").alias("ours"), F.col("slots").alias("theirs"))
    runs = met.groupBy(F.col("id").alias("doc_id"), "item_id", "n_item_words", "size", "exact", (F.col("at") - F.col("_at")).alias("_shift")).agg(
        F.sort_array(F.collect_set("_at")).alias("_starts"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("_pairs"), F.max("telling").alias("telling")
    )
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct((s + F.col("size")).alias("end"), (a["n"] + s + F.col("size") - F.greatest(a["end"], s)).alias("n")),
        lambda a: a["n"],
    )
    ours = F.array_distinct(F.transform("_pairs", lambda p: p["ours"]))
    runs = runs.where("telling").select(
        "doc_id",
        "item_id",
        "exact",
        "n_item_words",
        covered.alias("n_covered"),
        F.size(F.filter("_pairs", lambda p: p["ours"] != p["theirs"])).alias("n_changed"),
        (F.size("_pairs") == F.size(ours)).alias("consistent"),
    )
    enough = F.col("n_covered") >= F.least(F.lit(float(MIN_COVERED)), MIN_SHARE * F.col("n_item_words"))
    template = F.when(~F.col("exact"), F.struct("consistent", "n_covered", "n_item_words", "n_changed"))
    plain = F.when(F.col("exact"), F.struct("n_covered", "n_item_words"))
    best = runs.where(enough).groupBy("doc_id", "item_id").agg(F.max(template).alias("best"), F.max(plain).alias("plain"))
    return best.select(
        "doc_id",
        "item_id",
        F.coalesce("best.n_covered", "plain.n_covered").alias("n_covered"),
        F.coalesce("best.n_item_words", "plain.n_item_words").alias("n_item_words"),
        F.coalesce("best.n_changed", F.lit(0)).alias("n_changed"),
        F.coalesce("best.consistent", F.lit(True)).alias("consistent"),
        F.coalesce("plain.n_covered", F.lit(0)).alias("n_exact"),
        (F.coalesce("best.consistent", F.lit(True)) | F.col("plain").isNotNull()).alias("leaked"),
    )
