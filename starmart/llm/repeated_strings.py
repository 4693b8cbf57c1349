"""Remove every byte that lies in a long string occurring more than once in a corpus.

The corpus is parsed into phrases that end where a rolling hash of the next bytes triggers, as in
prefix-free parsing: equal strings are parsed alike wherever they stand. Sorting all suffixes would put
equal strings next to each other; here they meet by grouping on their hashes instead, phrase by phrase,
and single positions are looked at only where a repeat begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import scramble

TRIGGER_BYTES = 16
TRIGGER_BITS = 6  # one position in 64 begins a phrase
BLOCK = 128  # starting positions that are judged together at most

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = scramble(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2^64, as far as the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, 1 << 16, 2 * len(self.up))
            grow = lambda x: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]), dtype=np.uint64)
            self.up, self.down = grow(_BASE), grow(_INVERSE)


_powers = _Powers()


class Rolling:
    """Hashes of any substrings of one text, from prefix sums."""

    def __init__(self, data: bytes) -> None:
        self.n = len(data)
        _powers.reach(self.n)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * _powers.up[: self.n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * _powers.down[start])

    def triggers(self) -> np.ndarray:
        """Positions where a phrase begins."""
        if self.n < TRIGGER_BYTES:
            return np.zeros(0, np.int64)
        h = (self.sums[TRIGGER_BYTES:] - self.sums[:-TRIGGER_BYTES]) * _powers.down[: self.n - TRIGGER_BYTES + 1]
        return np.flatnonzero((h * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(64 - TRIGGER_BITS) == 0)


def _placed(text: Rolling, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of every block that has a phrase border, and the place the block counts from."""
    most, reach, border = text.n - length, length - TRIGGER_BYTES, text.triggers()
    before = np.concatenate([[-1], border[:-1]]) if len(border) else border
    parts = []
    for back in range(0, reach, BLOCK):
        high = border - back
        first = np.maximum(np.maximum(high - min(BLOCK, reach - back) + 1, before + 1), 0)
        last = np.minimum(high, most)
        parts.append(np.stack([first, last, high])[:, first <= last])
    first, last, high = np.concatenate(parts, axis=1)
    return first, last, high


def _loose(text: Rolling, length: int, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts outside all blocks, the hashes of their strings, and how often each was seen before in the text."""
    edge = np.zeros(text.n - length + 2, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last + 1, -1)
    at = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
    strings = text.of(at, at + length)
    order = np.argsort(strings, kind="stable")
    ordered = strings[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    begun = np.flatnonzero(new)
    seen = np.empty(len(at), np.int64)
    seen[order] = np.arange(len(at)) - np.repeat(begun, np.diff(np.append(begun, len(at))))
    return at, strings, seen


def blocks(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starting positions of strings of ``length`` bytes, in blocks (first, last) with two hashes.

    A start belongs to the next phrase border at or after it, and to a step of ``BLOCK`` positions back from
    there, so equal strings have equal places in their blocks. ``core`` hashes the bytes that all strings
    of a full block share; ``whole`` all bytes that the block's strings cover. Strings without a phrase
    border, as in one word said over and over, are blocks of their own; two of each are enough here,
    because ``within`` finds the ones that a text repeats.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    text = Rolling(data)
    first, last, high = _placed(text, length)
    core = text.of(high, high - BLOCK + 1 + length)
    whole = text.of(first, last + length) + scramble(((high - first) * length + high - last).astype(np.uint64))
    at, strings, seen = _loose(text, length, first, last)
    at, strings = at[seen < 2], strings[seen < 2]
    return np.concatenate([first, at]), np.concatenate([last, at]), np.concatenate([core, strings]), np.concatenate([whole, strings])


def within(data: bytes, length: int) -> np.ndarray:
    """Starts of strings without a phrase border that the text itself repeats."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    text = Rolling(data)
    at, strings, seen = _loose(text, length, *_placed(text, length)[:2])
    return at[np.isin(strings, strings[seen > 0])]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, pa.int64())


def _all_blocks(docs: DataFrame, length: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks((t or "").encode(), length) for t in batch.column("text").to_pylist()]
            keys = np.repeat(batch.column("key").to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), _signed(columns[2]), _signed(columns[3])],
                names=["key", "first", "last", "core", "whole"],
            )

    return docs.select("key", "text").mapInArrow(parse, "key long, first int, last int, core long, whole long")


def _positions(texts: DataFrame, length: int) -> DataFrame:
    """(string, key, at, single) for every start in the ``asked`` blocks of a text."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, asked in zip(*[batch.column(c).to_pylist() for c in ("key", "text", "asked")]):
                rolling = Rolling(text.encode())
                at = np.concatenate([np.arange(a["first"], a["last"] + 1) for a in asked])
                single = np.repeat([a["single"] for a in asked], [a["last"] + 1 - a["first"] for a in asked])
                yield pa.RecordBatch.from_arrays(
                    [_signed(rolling.of(at, at + length)), pa.array(np.full(len(at), key), pa.int64()), pa.array(at, pa.int32()), pa.array(single, pa.bool_())],
                    names=["string", "key", "at", "single"],
                )

    return texts.mapInArrow(expand, "string long, key long, at int, single boolean")


def remove_repeated(docs: DataFrame, work_dir: str, length: int = 400) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) without its repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts at any other place, in the same
    text or another one; strings never cross texts, and all are judged on the texts as given. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept``, the remaining bytes. Texts
    are UTF-8; null is empty; a repeated row repeats every string of the other. Strings are compared by
    64-bit hashes. Intermediate tables are written under ``work_dir``.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    groups = _all_blocks(rows, length).groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    groups = stored(groups.where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "repeated_cores")
    found = stored(_all_blocks(rows, length).join(groups, "core").select("key", "first", "last", "whole", "mixed"), "blocks")

    # blocks with a unique text around a repeated core: compare their strings one by one with those of
    # every different block text, each taken from one place
    mixed = found.where("mixed")
    texts = mixed.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last")).alias("at"))
    texts = stored(texts, "block_texts")
    asked = texts.select(F.col("at.key").alias("_key"), F.struct("at.first", "at.last", (F.col("n") == 1).alias("single")).alias("a"))
    asked = asked.groupBy("_key").agg(F.collect_list("a").alias("asked"))
    once = rows.select("key", "text").join(asked, F.col("key") == F.col("_key")).select("key", "text", "asked")
    positions = stored(_positions(once, length), "positions")
    twice = positions.groupBy(F.col("string").alias("_string")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_string")
    edges = positions.where("single").join(twice, F.col("string") == F.col("_string"), "left_semi").select("key", F.col("at").alias("first"), F.col("at").alias("last"))
    again = mixed.join(texts.where("n > 1").select(F.col("whole").alias("_whole")), F.col("whole") == F.col("_whole"), "left_semi")
    cuts = found.where("not mixed").select("key", "first", "last").union(again.select("key", "first", "last")).union(edges)
    cuts = cuts.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    return _without(rows.join(cuts, F.col("key") == F.col("_key"), "left").select("doc_id", "text", "cuts"), length)


def _without(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if cuts:
                    np.add.at(edge, [c["first"] for c in cuts], 1)
                    np.add.at(edge, [c["last"] + length for c in cuts], -1)
                own = within(data.tobytes(), length)
                np.add.at(edge, own, 1)
                np.add.at(edge, own + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                out["n_bytes"].append(len(data))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and bool(gone[0]))))
                out["kept"].append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *[pa.array(v) for v in out.values()]], names=["doc_id", *out])

    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
