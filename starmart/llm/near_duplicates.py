"""Group near-copies of documents by the Jaccard similarity of their word windows.

One hash function gives each set of windows its bottom-k sketch, the k smallest hashes. Documents that
share retained values meet in inverted lists; the sketch of a pair's union estimates the similarity;
the full sets confirm it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmart.llm.hashing import scramble, split_words, window_set
from starmart.operators.graph import connected_components
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_in_place
from starmart.session import shuffles_removed
from starmart.sources.files import remove_own

SKETCH = 64
CELLS = 1 << 19  # counters for how common retained values are; they set an order, not a result
SIZE_STEP = 1.03  # sets whose sizes differ by less are in one class of size
PARITY = [f"parity{i}" for i in range(8)]  # 512 bits
SHORT_LIST = 16  # up to so many members, comparing all costs less than looking for close ones


def needed_overlap(size: int, percent: int, k: int = SKETCH) -> int:
    """Retained values that a set of ``size`` windows shares with every similar set.

    Complete sketches share ``percent`` of their values at least. Of the k smallest hashes of a union,
    similar sets share a binomial number; six standard deviations below its mean is exceeded but for
    about one pair in a billion.
    """
    share = percent / 100
    if size < k:
        return max(1, math.ceil(share * size - 1e-9) if size < share * k else math.floor(share * k - 6 * math.sqrt(k * share * (1 - share))))
    return max(1, math.floor(share * k - 6 * math.sqrt(k * share * (1 - share))))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set of windows, and its sketch, per row of ``docs``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [window_set(split_words(t), words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _cell_counts(by_cell: GroupedData) -> np.ndarray:
    counted = by_cell.agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return counts


def inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """(value, digest, weight): the retained values by which similar sets must meet.

    If two sketches share at least c of k values, then in any common order of values they share one of
    the first k - c + 1. Rare values come first in the order, so text that many different documents
    contain makes no long lists. ``weight`` tells how common a document's values are; the most typical
    document of a group of variants has the largest.
    """
    cell = F.col("v").bitwiseAND(F.lit(CELLS - 1)).cast("int")
    shared = classes.sparkSession.sparkContext.broadcast(_cell_counts(classes.select(F.explode("sketch").alias("v")).groupBy(cell.alias("cell"))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            values, owners, weights = [], [], []
            for digest, size, sketch in zip(*[batch.column(c).to_pylist() for c in ("digest", "n_shingles", "sketch")]):
                v = np.array(sketch, np.int64)
                n = common[v & (CELLS - 1)]
                chosen = v[np.lexsort((v, n))][: len(v) - min(len(v), needed_overlap(size, percent)) + 1]
                values.append(chosen)
                owners += [digest] * len(chosen)
                weights += [float(np.log(n).mean())] * len(chosen)
            flat = np.concatenate(values) if values else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_pydict({"value": pa.array(flat), "digest": pa.array(owners, pa.binary()), "weight": pa.array(weights, pa.float64())})

    return classes.select("digest", "n_shingles", "sketch").mapInArrow(choose, "value long, digest binary, weight double")


def full_sets(docs: DataFrame, wanted: DataFrame, words: int, *, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """(digest, shingles) for the classes in ``wanted`` (doc_id, digest), computed from the texts again.

    The ids are sent to the texts, which are not shuffled."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [window_set(split_words(t), words) for t in batch.column("text").to_pylist()]
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["digest", "shingles"])

    ids = wanted.select(F.col("doc_id").alias("_id")).distinct()
    texts = lookup_in_place(docs.select("doc_id", "text"), ids, "doc_id", "_id", "left_semi", null_safe=True, max_broadcast_rows=max_broadcast_rows)
    return texts.mapInArrow(build, "digest binary, shingles array<long>").dropDuplicates(["digest"])


def _sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) of digests with a column of ``table`` for both, as column_a and column_b."""
    side = lambda name: table.select(F.col("digest").alias(name), F.col(column).alias(f"{column}_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) without those whose estimate lies six standard deviations under the limit.

    The k smallest hashes of a pair's union are its sketch; the share that both sets hold is the estimate."""
    share = percent / 100
    slack = 6 * math.sqrt(share * (1 - share) / SKETCH)
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return _sides(pairs, classes, "sketch").where(shared >= (share - slack) * F.size(union)).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of digests with intersection * 100 >= percent * union, on full sets."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    whole = _sides(pairs, sets, "shingles")
    return whole.where(100 * common >= percent * (F.size("shingles_a") + F.size("shingles_b") - common)).select("a", "b")


def with_heads(lists: DataFrame) -> DataFrame:
    """(value, digest, head) of the lists with two members or more; the head has the largest weight."""
    heads = lists.groupBy("value").agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("weight", "digest")).alias("_head")).where("_n > 1")
    return lists.join(heads.select("value", F.col("_head.digest").alias("head")), "value").select("value", "digest", "head")


def close_in_size(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of digests that can be similar, x from the rows of ``sets`` with ``asks``.

    ``sets`` has digest, part, asks and shingles. In any common order of windows, two similar sets share one
    of their first few; how few follows from both sizes, so sets meet by window and by their classes of size.
    Rare windows come first. A variant that is too far from its group's common text has enough windows of its
    own to fill these places, and meets only sets that share those. Pairs within a part are left out, and so are
    those that differ too much: each set has a bit per cell that tells whether it has an odd number of windows
    there, and every bit that two sets do not share is a window that only one of them has.
    """
    share = percent / 100
    cell = F.col("v").bitwiseAND(F.lit(CELLS - 1)).cast("int")
    shared = sets.sparkSession.sparkContext.broadcast(_cell_counts(sets.select(F.explode("shingles").alias("v")).groupBy(cell.alias("cell"))))
    size_class = lambda n: math.floor(math.log(n) / math.log(SIZE_STEP))

    def places(size: int, asks: bool) -> list[tuple[int, int]]:
        """(code of both classes of size, windows to look at) for one set and every class of its partners."""
        low, high = max(1, math.ceil(share * size - 1e-9)), math.floor(size / share + 1e-9)
        least = lambda c: max(low, math.ceil(SIZE_STEP**c - 1e-9))
        own = size_class(size)
        needed = lambda c: math.ceil(share / (1 + share) * (size + least(c)) - 1e-9)
        return [((own << 16 | c) if asks else (c << 16 | own), size - needed(c) + 1) for c in range(size_class(low), size_class(high) + 1)]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            shingles = batch.column("shingles")
            for i, (digest, part, asks) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("digest", "part", "asks")])):
                v = shingles[i].values.to_numpy()
                odd = np.packbits(np.bincount(v & 511, minlength=512) & 1).view(np.int64)
                ordered = v[np.lexsort((v, common[v & (CELLS - 1)]))].view(np.uint64)
                for role in (False, True) if asks else (False,):
                    chosen = [(c, min(n, len(v))) for c, n in places(len(v), role) if n > 0]
                    at = np.concatenate([np.arange(n) for _, n in chosen])
                    classes = np.repeat(np.array([c for c, _ in chosen], np.uint64), [n for _, n in chosen])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(scramble(ordered[at] + classes).view(np.int64)),
                            pa.array(len(v) - at, pa.int32()),
                            pa.array(np.full(len(at), len(v)), pa.int32()),
                            pa.array([digest], pa.binary()).take(pa.array(np.zeros(len(at), np.int64))),
                            pa.array([part], pa.binary()).take(pa.array(np.zeros(len(at), np.int64))),
                            pa.array(np.full(len(at), role), pa.bool_()),
                            *[pa.array(np.full(len(at), bits)) for bits in odd],
                        ],
                        names=["key", "rest", "size", "digest", "part", "asks", *PARITY],
                    )

    bits = "".join(f", {c} long" for c in PARITY)
    entries = sets.select("digest", "part", "asks", "shingles").mapInArrow(choose, f"key long, rest int, size int, digest binary, part binary, asks boolean{bits}")
    named = lambda rows, name: rows.select("key", F.col("digest").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("part", "rest", "size", *PARITY)])
    x, y = named(entries.where("asks"), "x"), named(entries.where("not asks"), "y")
    both = F.col("x_size") + F.col("y_size")
    # the first window that two sets share has all others behind it
    enough = (100 + percent) * F.least("x_rest", "y_rest") >= percent * both
    apart = sum((F.bit_count(F.col(f"x_{c}").bitwiseXOR(F.col(f"y_{c}"))) for c in PARITY), F.lit(0))
    near = (100 + percent) * apart <= (100 - percent) * both
    return x.join(y, (x["key"] == y["key"]) & (F.col("x_part") != F.col("y_part")) & enough & near).select("x", "y")


class Tables:
    """Intermediate tables as Parquet under a folder; each is removed once it has served."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.made: set[str] = set()

    def store(self, table: DataFrame, name: str) -> DataFrame:
        with shuffles_removed(self.spark):
            table.write.parquet(f"{self.folder}/{name}")
        self.made.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        for name in self.made & set(names):
            remove_own(self.spark, f"{self.folder}/{name}")
            self.made.discard(name)


def linked_groups(lists: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, tables: Tables, sketched: DataFrame | None = None) -> DataFrame:
    """(node, component) of the members of ``lists`` (value, digest, head) that are similar to another.

    ``sets_of`` gives the full sets (digest, shingles) of the digests in a table; ``sketched`` their sketches, if any.

    Members are first compared with their list's head only. Those outside the largest component that this
    gives a list are then compared with the members in other components: with all of them in a short list,
    in a longer one with those that ``close_in_size`` finds. Full sets are built only for pairs that the sketches
    make likely, if there are any, and for the open members of long lists.
    """
    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    both = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("digest"))
    chosen = lambda pairs: likely(pairs, sketched, percent) if sketched else pairs

    stars = lists.where("digest <> head").select(*ordered("digest", "head")).distinct()
    near = tables.store(chosen(stars), "likely_stars")
    links = tables.store(confirmed(near, tables.store(sets_of(both(near).distinct()), "star_sets"), percent), "star_links")
    tables.remove("star_sets", "likely_stars")
    parts = connected_components(links, "a", "b")

    part = lists.join(parts, F.col("digest") == F.col("node"), "left").select("value", "digest", "head", F.coalesce("component", "digest").alias("part"))
    part = tables.store(part, "parts")
    sizes = part.groupBy("value", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy(F.col("value").alias("_value")).agg(F.max(F.struct("n", "part")).alias("_top"), F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_parts"))
    asks = F.col("part") != F.col("_top.part")
    open_lists = part.where("digest <> head").join(largest.where("_parts > 1"), F.col("value") == F.col("_value"))
    open_lists = tables.store(open_lists.select("value", "digest", "part", asks.alias("asks"), (F.col("_n") <= SHORT_LIST).alias("short")), "open_lists")
    tables.remove("parts")

    short = open_lists.where("short")
    x, y = [short.select("value", F.col("digest").alias(c), F.col("part").alias(f"{c}_part"), F.col("asks").alias(f"{c}_asks")) for c in "xy"]
    pairs = x.where("x_asks").join(y, "value").where("x_part <> y_part and (not y_asks or x < y)").select(*ordered("x", "y")).distinct()
    near = tables.store(chosen(pairs.join(stars, ["a", "b"], "left_anti")), "likely_pairs")
    members = open_lists.where("not short").groupBy("digest").agg(F.first("part").alias("part"), F.max("asks").alias("asks"))
    sets = tables.store(sets_of(both(near).union(members.select("digest")).distinct()), "open_sets")
    close = close_in_size(members.join(sets, "digest"), percent).select(*ordered("x", "y"))
    rest = near.union(close.join(stars, ["a", "b"], "left_anti")).distinct()
    more = tables.store(confirmed(rest, sets, percent), "more_links")
    tables.remove("open_sets", "open_lists", "likely_pairs")

    return connected_components(links.union(more), "a", "b")


def near_duplicates(docs: DataFrame, work_dir: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): n_shingles, component_id and kept.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word windows is at least
    ``percent`` percent. component_id is the smallest doc_id that links lead to, the document itself
    included; kept marks the document that has this id. Words are compared in lower case (A-Z). A text
    with fewer words than a window is one window; a text without words, or null, is linked with
    nothing. Rows with a null doc_id take part in groups, but never give a group its id.

    Equal sets are one class from the start. In every inverted list, members are first compared with
    the most typical one only. What this leaves in different components is then compared pair by pair in
    short lists, and in long ones with the sets that share its rarest windows.
    Intermediate tables are written under ``work_dir``.
    """
    tables = Tables(docs.sparkSession, work_dir)
    sketched = tables.store(sketches(docs, words), "sketches")
    by_class = sketched.where("n_shingles > 0").groupBy("digest")
    classes = tables.store(by_class.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")
    info = tables.store(sketched.drop("sketch"), "digests")
    tables.remove("sketches")
    every = tables.store(inverted_lists(classes, percent), "all_lists")
    lists = tables.store(with_heads(every), "lists")
    tables.remove("all_lists")

    ids = classes.select("digest", "doc_id")
    sets_of = lambda wanted: full_sets(docs, ids.join(wanted, "digest", "left_semi"), words)
    groups = linked_groups(lists, sets_of, percent, tables, classes)
    ids = groups.join(classes.select(F.col("digest").alias("node"), "doc_id"), "node")
    first = ids.groupBy("component").agg(F.min("doc_id").alias("_first"))
    named = groups.join(first, "component").select(F.col("node").alias("digest"), "_first")
    label = classes.select("digest", "doc_id").join(named, "digest", "left").select(F.col("digest").alias("_digest"), F.coalesce("_first", "doc_id").alias("_component"))
    out = info.select("doc_id", "n_shingles", "digest").join(label, (F.col("digest") == F.col("_digest")) & (F.col("n_shingles") > 0), "left")
    component = F.coalesce("_component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
