"""Find paragraphs that repeat, word for word or nearly, across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import scramble, split_words, window_set, windows, word_hashes
from starmart.llm.near_duplicates import Tables, linked_groups, with_heads
from starmart.operators.joins import lookup_join


def tune_bands(percent: int, hashes: int = 100, recall: float = 0.999) -> tuple[int, int]:
    """(bands, rows): the most selective split of ``hashes`` values that still brings a pair at the limit
    of ``percent`` percent together with probability ``recall``."""
    share = percent / 100
    fitting = [(hashes // rows, rows) for rows in range(1, hashes + 1) if 1 - (1 - share**rows) ** (hashes // rows) >= recall]
    return fitting[-1] if fitting else (hashes, 1)


def _band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> list[np.ndarray]:
    """MinHash values of each set, joined to one hash per band."""
    n = np.arange(1, bands * rows + 1, dtype=np.uint64)
    factor, number = scramble(n) | np.uint64(1), np.arange(bands, dtype=np.uint64)
    out = []
    for s in sets:
        least = np.full(len(n), ~np.uint64(0))
        for part in range(0, len(s), 4096):
            least = np.minimum(least, (s[None, part : part + 4096] * factor[:, None] ^ (s[None, part : part + 4096] >> np.uint64(32))).min(axis=1))
        total = number
        for column in least.reshape(bands, rows).T:
            total = scramble(total * np.uint64(0x9E3779B97F4A7C15) + column)
        out.append(total.view(np.int64))
    return out


def _paragraphs(text: str | None, min_words: int) -> list[tuple[int, str, list[bytes]]]:
    """(line number, text, words) of every line of ``min_words`` words, and of shorter lines joined.

    Short lines belong together up to a long one, or up to a blank line once they have ``min_words``
    words, so a wrapped text has the same words in its paragraph wherever its lines break."""
    out, lines, words, first = [], [], [], 0

    def close() -> None:
        if len(words) >= min_words:
            out.append((first, "\n".join(lines), words))

    for i, line in enumerate((text or "").split("\n")):
        own = split_words(line)
        if len(own) >= min_words or (not own and len(words) >= min_words):
            close()
            lines, words = [], []
        if len(own) >= min_words:
            out.append((i, line, own))
        elif own:
            first = first if words else i
            lines.append(line)
            words.extend(own)
    close()
    return out


def _digest(windows: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(windows.tobytes())


def paragraph_table(docs: DataFrame, min_words: int, words: int, bands: int, rows: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _slices(batch):
                found = [(d, i, w) for d, t in zip(ids, texts) for i, _, w in _paragraphs(t, min_words)]
                sets = [window_set(w, words) for _, _, w in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([f[0] for f in found], pa.int64()),
                        "paragraph": pa.array([f[1] for f in found], pa.int32()),
                        "n_words": pa.array([len(f[2]) for f in found], pa.int64()),
                        "digest": pa.array([_digest(s) for s in sets], pa.binary()),
                        "bands": pa.array(_band_hashes(sets, bands, rows), pa.list_(pa.int64())),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(parse, "doc_id long, paragraph int, n_words long, digest binary, bands array<long>")


def _slices(batch: pa.RecordBatch, size: int = 500) -> Iterator[tuple[list, list]]:
    for i in range(0, batch.num_rows, size):
        part = batch.slice(i, size)
        yield part.column("doc_id").to_pylist(), part.column("text").to_pylist()


def paragraph_sets(docs: DataFrame, wanted: DataFrame, min_words: int, words: int) -> DataFrame:
    """(digest, shingles) of the paragraphs whose digests are in ``wanted``."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch):
                found = {_digest(window_set(w, words)): line for t in texts for _, line, w in _paragraphs(t, min_words)}
                yield pa.RecordBatch.from_pydict({"digest": pa.array(list(found), pa.binary()), "line": pa.array(list(found.values()), pa.string())})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [window_set(split_words(t), words).view(np.int64) for t in batch.column("line").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(sets, pa.list_(pa.int64()))], names=["digest", "shingles"])

    texts = docs.select("doc_id", "text").mapInArrow(lines, "digest binary, line string")
    texts = texts.join(wanted.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("line").alias("line"))
    return texts.mapInArrow(build, "digest binary, shingles array<long>")


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """The values that occur twice or more in a column, as ``_value``."""
    return rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_value")


def repeated_paragraphs(docs: DataFrame, work_dir: str, min_words: int = 20, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for every paragraph of ``docs`` (``doc_id``, ``text``) that occurs again, alike or nearly.

    Paragraphs are lines of ``min_words`` words or more, and shorter neighbouring lines joined. Two are linked if their sets of ``words``-word
    windows have a Jaccard similarity of at least ``percent`` percent; MinHash bands find the pairs, and the
    full sets confirm them. Returns doc_id, paragraph (number of its first line, from 0), n_words, first_doc_id and
    first_paragraph (the earliest member of its group, which stays) and removed. Null and empty texts
    have no paragraphs; a repeated row repeats its paragraphs. Equal paragraphs are one class from the
    start, so copies are never paired. Intermediate tables are written under ``work_dir``.
    """
    tables = Tables(docs.sparkSession, work_dir)
    found = tables.store(paragraph_table(docs, min_words, words, *tune_bands(percent)), "paragraphs")
    # most values belong to one class only; counting them bare leaves few rows to carry further
    classes = found.groupBy("digest").agg(F.first("bands").alias("bands"), F.count(F.lit(1)).alias("n"))
    classes = tables.store(classes, "classes")
    found = tables.store(found.drop("bands"), "places")
    tables.remove("paragraphs")
    shared = tables.store(repeated_values(classes.select(F.explode("bands").alias("value")), "value"), "shared_values")
    lists = classes.select(F.explode("bands").alias("value"), "digest", F.col("n").cast("double").alias("weight"))
    lists = tables.store(lookup_join(lists, shared, "value", "_value", "left_semi"), "shared_lists")
    tables.remove("classes", "shared_values")
    lists = tables.store(with_heads(lists), "lists")
    groups = linked_groups(lists, lambda wanted: paragraph_sets(docs, wanted, min_words, words), percent, tables)

    places = found.select("doc_id", "paragraph", "n_words", "digest").join(groups, F.col("digest") == F.col("node"), "left")
    places = places.select("doc_id", "paragraph", "n_words", F.coalesce("component", "digest").alias("group"))
    first = places.groupBy(F.col("group").alias("_group")).agg(F.min(F.struct("doc_id", "paragraph")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    own = F.struct("doc_id", "paragraph").eqNullSafe(F.col("_first"))
    return places.join(first, F.col("group") == F.col("_group")).select(
        "doc_id", "paragraph", "n_words", F.col("_first.doc_id").alias("first_doc_id"), F.col("_first.paragraph").alias("first_paragraph"), (~own).alias("removed")
    )


def passage_starts(hashes: np.ndarray, size: int) -> np.ndarray:
    """First words of the passages of ``size`` words that stand for a text.

    Of ``size`` neighbouring passages the one with the smallest hash is taken, so two texts that share
    ``2 * size - 1`` words in a row have a passage in common, wherever these words stand. Together with the
    first and the last passage they cover every word."""
    if len(hashes) < size:
        return np.zeros(0, np.int64)
    values = windows(hashes, size)
    near = np.lib.stride_tricks.sliding_window_view(values, min(size, len(values)))
    at = np.unique(np.concatenate([[0, len(values) - 1], near.argmin(axis=1) + np.arange(len(near))]))
    if len(np.unique(values[at])) == len(at):
        return at
    last, apart = {}, []  # a passage that repeats at once must not overlap itself
    for i, value in zip(at.tolist(), values[at].tolist()):
        if i - last.get(value, -size) >= size:
            last[value] = i
            apart.append(i)
    return np.array(apart, np.int64)


def passage_table(docs: DataFrame, size: int) -> DataFrame:
    """One row per passage: its first word's line and number, and the paragraphs of its first and last word (-1: none)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _slices(batch):
                owners, columns, digests = [], [np.zeros((4, 0), np.int64)], []
                for doc_id, text in zip(ids, texts):
                    lines = [split_words(line) for line in (text or "").split("\n")]
                    hashes = word_hashes([w for line in lines for w in line])
                    at = passage_starts(hashes, size)
                    if len(at) == 0:
                        continue
                    line_of = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
                    paragraph_of = np.full(len(hashes), -1)
                    for first, _, words in _paragraphs(text, size):
                        start = np.searchsorted(line_of, first)
                        paragraph_of[start : start + len(words)] = first
                    owners += [doc_id] * len(at)
                    columns.append(np.stack([line_of[at], at, paragraph_of[at], paragraph_of[at + size - 1]]))
                    digests += [xxhash.xxh3_128_digest(hashes[i : i + size].tobytes()) for i in at.tolist()]
                numbers = [pa.array(c, pa.int32()) for c in np.concatenate(columns, axis=1).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), *numbers, pa.array(digests, pa.binary())], names=["doc_id", "paragraph", "start", "begins_in", "ends_in", "digest"])

    return docs.select("doc_id", "text").mapInArrow(parse, "doc_id long, paragraph int, start int, begins_in int, ends_in int, digest binary")


def repeated_text(docs: DataFrame, work_dir: str, min_words: int = 20) -> DataFrame:
    """The rows of ``repeated_paragraphs``, and one for every other passage that repeats word for word.

    Passages have ``min_words`` words and ignore where lines and paragraphs begin, so every run of
    ``2 * min_words - 1`` words that two texts share is found, also inside longer lines. ``start`` is the
    number of a passage's first word in its document, null for whole paragraphs; ``paragraph`` is its line. Passages overlap;
    those that touch a removed paragraph are left out, so one copy of each always stays.
    """
    tables = Tables(docs.sparkSession, f"{work_dir}/passages")
    repeated_paragraphs(docs, f"{work_dir}/paragraphs", min_words).write.parquet(f"{work_dir}/repeated")
    whole = docs.sparkSession.read.parquet(f"{work_dir}/repeated")
    passages = tables.store(passage_table(docs, min_words), "all")
    often = tables.store(repeated_values(passages, "digest"), "often")
    left = tables.store(lookup_join(passages, often, "digest", "_value", "left_semi"), "repeated")
    tables.remove("all", "often")
    gone = whole.where("removed").select(F.col("doc_id").alias("_id"), F.col("paragraph").alias("_paragraph")).distinct()
    for end in ("begins_in", "ends_in"):
        left = left.join(gone, (F.col("doc_id") == F.col("_id")) & (F.col(end) == F.col("_paragraph")), "left_anti")
    left = tables.store(left, "left")
    place = F.struct("doc_id", "start", "paragraph")
    first = left.groupBy(F.col("digest").alias("_digest")).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = left.join(first, F.col("digest") == F.col("_digest")).select(
        "doc_id",
        "paragraph",
        F.lit(min_words).cast("long").alias("n_words"),
        F.col("_first.doc_id").alias("first_doc_id"),
        F.col("_first.paragraph").alias("first_paragraph"),
        (~place.eqNullSafe(F.col("_first"))).alias("removed"),
        "start",
        F.col("_first.start").alias("first_start"),
    )
    nothing = F.lit(None).cast("int")
    return whole.withColumns({"start": nothing, "first_start": nothing}).unionByName(found)
