"""Score texts with a subword model that sums over all segmentations of each word."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import exp, log, log1p, log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}".encode()  # marks a word's beginning in the vocabulary
VOCABULARY_FILE = "piece_bpe_32k.model"
COMMON_WORDS = 200_000
FLUSH = 300_000  # distinct words that a task holds before it passes its counts on


def words_of(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words as bytes; the separators of ``bytes.split`` are blank, tab and line ends."""
    return (text or "").encode().lower().split()


def load_pieces(path: str) -> list[bytes]:
    """Lower-case pieces of a sentencepiece vocabulary in its order, single bytes included."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i).encode() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain = [p for p in pieces if p == p.lower() and WORD_START not in p[1:]]
    return list(dict.fromkeys([*plain, *(bytes([b]) for b in range(256))]))


def prefix_table(log_probs: dict[bytes, float]) -> dict[bytes, float | None]:
    """Every prefix of every piece, with the piece's log-probability or None, so that a search can stop early."""
    table: dict[bytes, float | None] = {p[:n]: None for p in log_probs for n in range(1, len(p))}
    return table | log_probs


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + log1p(exp(b - a)) if a >= b else b + log1p(exp(a - b))


def forward(word: bytes, table: dict[bytes, float | None], edges: list[tuple[int, int, float]] | None = None) -> list[float]:
    """Log-probability of reaching each position over all segmentations; the last is the word's.

    The pieces used are added to ``edges``."""
    text = WORD_START + word
    size = len(text)
    reach: list[float | None] = [0.0, *[None] * size]
    for i in range(size):
        here = reach[i]
        if here is None:
            continue
        for j in range(i + 1, size + 1):
            piece = text[i:j]
            if piece not in table:
                break
            p = table[piece]
            if p is not None:
                new, old = here + p, reach[j]
                if old is None:
                    reach[j] = new
                elif old >= new:
                    reach[j] = old + log1p(exp(new - old))
                else:
                    reach[j] = new + log1p(exp(old - new))
                if edges is not None:
                    edges.append((i, j, p))
    return reach


def expected_pieces(word: bytes, times: int, table: dict[bytes, float | None], into: dict[bytes, float]) -> None:
    """Add how often each piece is expected in ``times`` uses of ``word``."""
    edges: list[tuple[int, int, float]] = []
    reach = forward(word, table, edges)
    text, size = WORD_START + word, len(reach) - 1
    back: list[float | None] = [*[None] * size, 0.0]
    total = reach[size]
    for i, j, p in reversed(edges):
        if back[j] is None:
            continue
        after = p + back[j]
        back[i] = after if back[i] is None else _add(back[i], after)
        piece = text[i:j]
        into[piece] = into.get(piece, 0.0) + times * exp(reach[i] + after - total)


def count_words(docs: DataFrame) -> DataFrame:
    """word, n_train and n_all over ``docs`` (text, train): each task sums what it reads first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, rest = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            words = list(train.keys() | rest.keys())
            n = [train[w] for w in words]
            out = pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "n_train": pa.array(n, pa.int64()), "n_all": pa.array([a + rest[w] for a, w in zip(n, words)], pa.int64())})
            train.clear()
            rest.clear()
            return out

        for batch in batches:
            for text, is_train in zip(batch.column("text").to_pylist(), batch.column("train").to_pylist()):
                (train if is_train else rest).update(words_of(text))
                if len(train) + len(rest) > FLUSH:
                    yield flush()
        yield flush()

    parts = docs.select("text", "train").mapInArrow(count, "word binary, n_train long, n_all long")
    return parts.groupBy("word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))


def fit_pieces(words: DataFrame, pieces: list[bytes], ends: int, rounds: int = 1) -> tuple[dict[bytes, float], float]:
    """Log-probabilities of the pieces and of the end of a text, by expectation maximisation.

    The start is Zipf's law over the vocabulary's order. Each round sums expected piece counts over the
    training words; the driver receives one number per piece of the vocabulary.
    """
    start = {p: 1.0 / (i + 10) for i, p in enumerate(pieces)}
    total = sum(start.values())
    logs = {p: log(v / total) for p, v in start.items()}
    end = log(0.01)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(logs)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table, found = prefix_table(shared.value), {}
            for batch in batches:
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n_train").to_pylist()):
                    expected_pieces(word, n, table, found)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.float64())})

        counted = words.where("n_train > 0").select("word", "n_train").mapInArrow(expect, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        n = {bytes(r.piece): r.n for r in counted.collect()}
        total = sum(n.values()) + ends + 0.1 * (len(pieces) + 1)
        logs = {p: log((n.get(p, 0.0) + 0.1) / total) for p in pieces}
        end = log((ends + 0.1) / total)
    return logs, end


def score_texts(docs: DataFrame, held_out, work_dir: str, vocabulary: str | None = None, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every document with a word model and a subword lattice, both learned from the documents
    for which ``held_out`` (a boolean column) is false.

    Tokens are lower-case (A-Z) words and one end per text. ``base_score`` sums log10((c + 0.5) / (N +
    0.5 (V + 1))) over the tokens, c being a token's training count, N all and V the distinct training
    tokens. ``score`` is the log10 probability of the text under the subword model: the pieces of an
    existing vocabulary (a sentencepiece file, by default the one in TOKENIZER_DIR) have unigram
    probabilities, and every segmentation of every word counts. Words do not share pieces, so each
    distinct word is scored once, and its score is looked up for every use.

    Word scores are written under ``work_dir``. At most ``common_words`` of them, the most frequent, are
    broadcast; the other words of each document are joined. Returns one row per row of ``docs``: doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score. A null text is empty and has only its
    end. Rows with the same doc_id, or with none, are scored each on its own.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts_path, scores_path = f"{work_dir}/word_counts", f"{work_dir}/word_scores"
    count_words(rows.select("text", (~F.col("held_out")).alias("train"))).write.parquet(counts_path)
    words = spark.read.parquet(counts_path)
    ends = rows.where(~F.col("held_out")).count()
    seen = words.where("n_train > 0").agg(F.coalesce(F.sum("n_train"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    n, v = seen.n + ends, seen.v + (1 if ends else 0)
    norm = log10(n + 0.5 * (v + 1))
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    logs, end = fit_pieces(words, load_pieces(path), ends)
    shared = spark.sparkContext.broadcast(logs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_table(shared.value)
        for batch in batches:
            values = [forward(w, table)[-1] / log(10) for w in batch.column("word").to_pylist()]
            base = [log10(c + 0.5) - norm for c in batch.column("n_train").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n_train"), batch.column("n_all"), pa.array(base, pa.float64()), pa.array(values, pa.float64())],
                names=["word", "n_train", "n_all", "base", "lattice"],
            )

    words.mapInArrow(score, "word binary, n_train long, n_all long, base double, lattice double").write.parquet(scores_path)
    scored = spark.read.parquet(scores_path)

    common = spark.sparkContext.broadcast(_most_common(scored, common_words))
    end_base, end_score = log10(ends + 0.5) - norm, end / log(10)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in batches:
            out = {k: [] for k in ("doc_id", "held_out", "n_tokens", "n_known", "base", "lattice", "rest")}
            for doc_id, text, held in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "held_out")]):
                tokens = words_of(text)
                found = [known.get(w) for w in tokens]
                rest = [w for w, f in zip(tokens, found) if f is None]
                found = [f for f in found if f is not None]
                for k, x in zip(
                    out,
                    (doc_id, held, len(tokens) + 1, sum(f[0] for f in found) + bool(ends), sum(f[1] for f in found) + end_base, sum(f[2] for f in found) + end_score, rest),
                ):
                    out[k].append(x)
            yield pa.RecordBatch.from_arrays([pa.array(out[k], t) for k, t in _PARTIAL.items()], names=list(_PARTIAL))

    partial = rows.mapInArrow(look_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, lattice double, rest array<binary>")
    # each text gets a key, stored with its sums, so that a task that runs again sees the same one
    partial.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/sums")
    partial = spark.read.parquet(f"{work_dir}/sums")
    # the sums travel on a row of their own, under a key with a blank in it, which no word has
    own = F.struct(F.encode(F.concat(F.lit(" "), F.col("row").cast("string")), "utf-8").alias("word"), *[F.col(c).alias(c) for c in ("n_tokens", "n_known", "base", "lattice")])
    zero = lambda w: F.struct(w.alias("word"), F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base"), F.lit(0.0).alias("lattice"))
    single = partial.select("row", "doc_id", "held_out", F.inline(F.concat(F.array(own), F.transform("rest", zero))))
    rare = scored.select(F.col("word").alias("_word"), (F.col("n_train") > 0).cast("long").alias("_known"), F.col("base").alias("_base"), F.col("lattice").alias("_lattice"))
    joined = single.join(rare, F.col("word") == F.col("_word"), "left")
    add = lambda a, b, zero: F.sum(F.col(a) + F.coalesce(b, F.lit(zero)))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        add("n_known", "_known", 0).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        add("base", "_base", 0.0).alias("base_score"),
        add("lattice", "_lattice", 0.0).alias("score"),
    )
    return sums.drop("row")


_PARTIAL = {
    "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
    "base": pa.float64(), "lattice": pa.float64(), "rest": pa.list_(pa.binary()),
}


def _most_common(scored: DataFrame, limit: int) -> dict[bytes, tuple[int, float, float]]:
    """known, base and lattice score of the most frequent words, ``limit`` at most.

    Words are counted by the size class of their frequency, and whole classes are taken from the top."""
    size_class = F.floor(8 * F.log2("n_all"))
    classes = scored.groupBy(size_class.alias("c")).count().orderBy(F.desc("c")).collect()
    lowest, taken = None, 0
    for r in classes:
        if taken + r["count"] > limit:
            break
        lowest, taken = r.c, taken + r["count"]
    if lowest is None:
        return {}
    top = scored.where(size_class >= lowest).select("word", (F.col("n_train") > 0).cast("int").alias("known"), "base", "lattice").toArrow()
    return dict(zip(top["word"].to_pylist(), zip(*[top[c].to_pylist() for c in ("known", "base", "lattice")])))
