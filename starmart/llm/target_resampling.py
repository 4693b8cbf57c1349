"""Draw documents that resemble a target set, by importance weights of hashed word pairs.

Texts are read in blocks: a block's texts are joined with a separator, one pass of a regular expression
finds all its words, and the offsets of the texts tell which neighbours stand in different ones. Features are
single words and pairs, counted in a fixed number of buckets. Gumbel noise on the log weights makes taking
the highest scores the same as drawing without replacement.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.identity import assign_identity

BUCKETS = 10_000
BLOCK_BYTES = 4 << 20
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower case, as UTF-8
IN_WORD = np.array([WORD.fullmatch(bytes([b])) is not None for b in range(256)])
SEPARATOR = b"\n"


def _byte_table() -> np.ndarray:
    """CRC-32 of every single byte, without the usual inversions."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


BYTE_TABLE = _byte_table()


def blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts as lower-case UTF-8 (A-Z only), in blocks of BLOCK_BYTES, or of one longer text."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode().lower()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield block


def features(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text and bucket of every feature of a block."""
    ends = np.cumsum([len(t) + len(SEPARATOR) for t in block])
    joined = SEPARATOR.join(block)
    words = WORD.findall(joined)
    inside = IN_WORD[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(joined) else np.zeros(0, np.int64)
    text = np.searchsorted(ends, starts, side="right")
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    # the checksum of "word " goes on from that of "word", and that of a pair from there
    state = ~single[:-1]
    spaced = ~(BYTE_TABLE[(state ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ state >> np.uint32(8))
    pair = np.fromiter(map(crc32, words[1:], spaced.tolist()), np.uint32, max(0, len(words) - 1))
    within = text[1:] == text[:-1]
    return np.bincount(text, minlength=len(block)), np.concatenate([text, text[1:][within]]), np.concatenate([single, pair[within]]) % BUCKETS


def bucket_counts(table: DataFrame) -> np.ndarray:
    """Features of all texts of ``table`` per bucket; only one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text").to_pylist()):
                counts += np.bincount(features(block)[2], minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["bucket", "n"])

    found = table.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    every, wanted = int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1) * (every + BUCKETS) / ((s + 1) * (wanted + BUCKETS))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())])


def noise(seed: int, doc_id: int | None) -> int:
    """1000 times a Gumbel number that depends on seed and document only, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found, total = [], [], []
            for block in blocks(batch.column("text").to_pylist()):
                n_words, text, bucket = features(block)
                words.append(n_words)
                found.append(np.bincount(text, minlength=len(block)))
                total.append(np.bincount(text, shared.value[bucket], len(block)).astype(np.int64))
            if not words:
                continue
            n_words, n_features, sums = (np.concatenate(x) for x in (words, found, total))
            weight = np.where(n_features > 0, sums // np.maximum(n_features, 1), 0)
            extra = np.array([noise(seed, d) for d in batch.column("doc_id").to_pylist()])
            columns = [pa.array(x) for x in (n_words, n_features, weight, weight + extra)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, work_dir: str, *, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with n_features, weight, score, rank and n_words.

    ``percent`` percent of the documents with ``min_words`` words or more are drawn: those have a rank from 1,
    by falling score and then rising doc_id; it is null for all others. weight is the mean gain of a
    document's features, 0 without any; ``target`` (text) gives what is wanted. Words are runs of digits, letters
    in lower case (A-Z) and other characters beyond ASCII. A null text has no words. Repeated rows are weighed
    and drawn one by one; a null doc_id comes after all others of its score. Without a target text, rare features weigh
    more. An empty table gives no rows. The scores are written under ``work_dir``.
    """
    weigh(docs, gains(bucket_counts(docs), bucket_counts(target)), seed).write.parquet(f"{work_dir}/scores")
    rows = docs.sparkSession.read.parquet(f"{work_dir}/scores")
    enough = F.col("n_words") >= min_words
    drawn = percent * rows.where(enough).count() // 100
    ranked = assign_identity(rows.orderBy(enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id")), 1, "_place")
    rank = F.when(enough & (F.col("_place") <= drawn), F.col("_place"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words")
