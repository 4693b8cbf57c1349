"""Group vectors that point almost the same way, and keep one of each group.

Spherical k-means, fitted on a bounded sample, gives cells of nearby directions. Every vector belongs to the
cell of its nearest centre and also visits those that are almost as near, as a close partner may belong there.
Blocks of a cell's own vectors are compared with all its members by matrix products. A task returns counts and
the links that hold its groups together, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join

MAX_CELLS = 8192
SAMPLE_PER_CELL = 32  # with 8192 cells, 262,144 vectors reach the driver
MIN_SAMPLE = 10_000
BLOCK = 4096  # own vectors of a cell in one task
CELL_BITS = 20  # a cell's number holds the vectors' length above these bits


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors of length 1) for every length of list in ``column``.

    Vectors that are null, zero, or hold a component that is null or not finite are left out."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for size in np.unique(sizes[sizes > 0]):
        x = values[np.repeat(sizes == size, sizes)].reshape(-1, size)
        largest = np.abs(x).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        x = x[usable] / largest[usable, None]
        yield np.flatnonzero(sizes == size)[usable], x / np.linalg.norm(x, axis=1)[:, None]


def spherical_kmeans(x: np.ndarray, n_cells: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Centres of length 1 of at most ``n_cells`` cells of the unit vectors ``x``."""
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(seed).permutation(len(x))[:n_cells]]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        cells, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(x[order], starts)
        norms = np.linalg.norm(sums, axis=1)
        centres[cells[norms > 0]] = sums[norms > 0] / norms[norms > 0, None]
    return centres


def fit_cells(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centres by length of vector, from a random sample whose size is bounded by the number of cells."""
    n = vectors.count()
    n_cells = min(MAX_CELLS, max(1, round(math.sqrt(n) / 4)))
    wanted = max(MIN_SAMPLE, SAMPLE_PER_CELL * n_cells)
    sample = vectors.select("embedding").sample(min(1.0, wanted / max(n, 1)), seed=1).toArrow()
    return {x.shape[1]: spherical_kmeans(x, n_cells) for _, x in unit_vectors(sample["embedding"].combine_chunks()) if len(x)}


def placed(vectors: DataFrame, centres: dict[int, np.ndarray], margin: float) -> DataFrame:
    """vec_id, embedding, a digest of the direction and its cells, the own one first, per row of ``vectors``.

    Unusable vectors have a null digest. A length that the sample lacked has one cell."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, cells = [None] * len(batch), [None] * len(batch)
            for rows, x in unit_vectors(batch.column("embedding")):
                near = x @ shared.value.get(x.shape[1], np.zeros((1, x.shape[1]))).T
                own = near.argmax(axis=1)
                visited = near >= near.max(axis=1)[:, None] - margin
                visited[np.arange(len(x)), own] = False
                base = x.shape[1] << CELL_BITS
                for row, vector, first, others in zip(rows, x, own, visited):
                    digests[row] = xxhash.xxh3_128_digest((vector + 0.0).tobytes())
                    cells[row] = base + np.concatenate([[first], np.flatnonzero(others)])
            columns = [batch.column("vec_id"), batch.column("embedding"), pa.array(digests, pa.binary()), pa.array(cells, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "embedding", "digest", "cells"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(place, f"vec_id long, embedding {kind}, digest binary, cells array<long>")


def linked_parts(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The connected part of every row and column of a matrix of links, named by a row; -1 without links."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for seed in np.flatnonzero(links.any(axis=1)):
        new = np.array([seed]) if rows[seed] < 0 else np.zeros(0, np.int64)
        while len(new):
            rows[new] = seed
            reached = np.flatnonzero(links[new].any(axis=0) & (columns < 0))
            columns[reached] = seed
            new = np.flatnonzero(links[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def compare_block(table: pa.Table, least: float) -> pa.Table:
    """Links of one block of a cell's own vectors (``asks``) with one block of its members (``answers``).

    Returns (digest, links, part): what to add to a vector's number of links, and a vector of its group. Two
    vectors that visit each other's cells are counted in the cell with the smaller number only.
    """
    asks, answers = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "answers"))
    (_, x), = unit_vectors(table["embedding"].combine_chunks())
    cells, copies = table["cells"].to_pylist(), table["copies"].to_numpy()
    here = table["cell"][0].as_py()
    own = np.array([c[0] for c in cells])
    links = np.empty((len(asks), len(answers)), bool)
    for i in range(0, len(asks), 512):
        links[i : i + 512] = x[asks[i : i + 512]] @ x[answers].T >= least
    links &= asks[:, None] != answers
    for i, row in enumerate(asks):
        for cell in cells[row][1:]:
            if cell < here:
                links[i, own[answers] == cell] = False
    rows, columns = linked_parts(links)
    asked, answered = rows >= 0, columns >= 0
    n_asked = (links[asked] @ copies[answers].astype(np.float64)).astype(np.int64)
    n_answered = np.where(own[answers] == here, 0, copies[asks].astype(np.float64) @ links).astype(np.int64)[answered]
    digests = table["digest"].combine_chunks()
    of = lambda numbers: digests.take(pa.array(numbers))
    found = [
        pa.table({"digest": of(asks[asked]), "links": n_asked, "part": of(asks[rows[asked]])}),
        pa.table({"digest": of(answers[answered]), "links": n_answered, "part": of(asks[columns[answered]])}),
    ]
    return pa.concat_tables(found)


def compared(classes: DataFrame, least: float) -> DataFrame:
    """(digest, links, part) from all blocks of all cells of ``classes`` (digest, embedding, cells, copies)."""
    sizes = classes.groupBy(F.col("cells")[0].alias("cell")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    split = {c: math.ceil(n / BLOCK) for c, n in zip(sizes["cell"].to_pylist(), sizes["n"].to_pylist()) if n > BLOCK}
    blocks = F.lit(1)
    if split:
        blocks = F.coalesce(F.create_map(*[F.lit(v).cast("long") for pair in split.items() for v in pair])[F.col("cell")], F.lit(1))
    members = classes.select("*", F.explode("cells").alias("cell")).withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own, same = F.col("cell") == F.col("cells")[0], F.col("block")
    meeting = lambda i, j, asks, answers: F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), answers.alias("answers"))
    asking = F.when(own, F.transform(every, lambda j: meeting(same, j, F.lit(True), j == same)))
    answering = F.transform(F.filter(every, lambda i: ~own | (i != same)), lambda i: meeting(i, same, F.lit(False), F.lit(True)))
    tasks = members.select("digest", "embedding", "cells", "copies", "cell", F.inline(F.concat(F.coalesce(asking, F.array().cast(MEETINGS)), answering)))
    return tasks.groupBy("cell", "i", "j").applyInArrow(lambda t: compare_block(t, least), "digest binary, links long, part binary")


MEETINGS = "array<struct<i: bigint, j: bigint, asks: boolean, answers: boolean>>"


def near_vectors(vectors: DataFrame, work_dir: str, *, least: float = 0.9, margin: float = 0.1) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): n_links, component_id and kept.

    n_links counts the other rows found with a cosine of ``least`` or more, in double precision; component_id is
    the smallest vec_id that links lead to, the row's own included; kept marks the row with this id. A vector
    visits all cells whose centre's cosine is within ``margin`` of the nearest one's; a wider margin finds
    more of the links between cells. Equal directions are compared as one. Vectors that are null, zero, or
    hold a null or non-finite component link with nothing, as do vectors of different lengths. Repeated rows
    link with each other. Rows with a null vec_id never give a group its id. An empty table gives no rows.

    The cost of a group of different, but close vectors grows with the square of its size, in blocks that are
    spread over tasks. Intermediate tables are written under ``work_dir``.
    """
    spark = vectors.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = stored(placed(vectors, fit_cells(vectors), margin), "placed")
    by_direction = rows.where("digest is not null").groupBy("digest")
    first = lambda name: F.first(name).alias(name)
    classes = by_direction.agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"), first("cells"), first("embedding"))
    classes = stored(classes, "classes")
    found = stored(compared(classes, least), "links")

    groups = connected_components(found, "digest", "part")
    links = found.groupBy("digest").agg(F.sum("links").alias("links"))
    named = classes.select("digest", "vec_id", "copies").join(links, "digest", "left").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    named = named.join(smallest, "component", "left").where("links is not null or copies > 1")
    named = named.select(F.col("digest").alias("_digest"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("least", "vec_id").alias("least"))
    out = lookup_join(rows.select("vec_id", "digest"), named, "digest", "_digest")
    component = F.coalesce("least", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
