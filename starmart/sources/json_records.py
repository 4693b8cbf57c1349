"""Loading raw JSON text into a staging layout: by a JSON path list or by key name.

Each input row holds one JSON document as text (a line of a JSON Lines file, or a whole file body).
Parsing uses Spark's ``try_parse_json`` (VARIANT) and ``try_variant_get``, all on the JVM, one pass
per row, no Python. Rules:

* The i-th path feeds the i-th column (path-list load), or the key equal to the column name feeds it
  (by-name load). Key names match exactly, case included; missing keys and JSON null give NULL;
  unknown keys are ignored.
* Numeric columns take JSON numbers or numeric strings; '' gives NULL; integer columns take whole
  numbers that fit their width, and of strings only plain digits (12.0 is a whole number, "12.0" is not).
* A document is bad for one reason, checked in this order: ``malformed`` (not one complete JSON
  object, or an object that repeats a key), ``type`` (a value does not convert), ``length`` (a string over its UTF-8 byte limit after
  unescaping).

Strict loads fail on any bad document and write nothing; lenient loads write the good rows and set the
bad ones aside in a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import WHOLE_NUMBER, conversion_failed, convert_text, utf8_bytes
from starmart.schema import TableSpec

END = "end-of-record"
MALFORMED = "malformed"
TYPE = "type"
LENGTH = "length"


class BadInput(ValueError):
    """Raised by a strict load when some input documents break the rules; nothing is written."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        super().__init__(f"{table}: bad input documents {counts}")


def key_paths(spec: TableSpec) -> list[str]:
    """JSON paths that match each column of ``spec`` by exact key name."""
    return [f"$['{c.name}']" for c in spec.columns]


def path_list(json_paths: DataFrame, position: str = "position", path: str = "json_path") -> list[str]:
    """The ordered path list from a (position, json_path) table; it has one row per staged column."""
    rows = json_paths.select(position, path).orderBy(position).collect()
    positions = [r[0] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"path list positions must run 1..n without gaps, got {positions}")
    return [r[1] for r in rows]


def spread(df: DataFrame) -> DataFrame:
    """Parsing JSON is CPU-heavy: when the input arrives in fewer partitions than the cluster has
    cores (one large file, say), spread it round-robin first. Inputs made of many files are left as
    they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _inexact_string(path: str, text: Column) -> Column:
    """Whether the value at ``path`` is a JSON string of other characters than digits, such as "1e3"."""
    kind = F.schema_of_variant(F.try_variant_get("_v", F.lit(path.replace("$", "$[0]", 1)), "variant"))
    return F.coalesce((text != "") & ~text.rlike(WHOLE_NUMBER) & (kind == "STRING"), F.lit(False))


def classify(df: DataFrame, text_col: str, spec: TableSpec, paths: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Typed ``spec`` columns plus ``_reason`` (NULL for a good document) for every input row.

    ``keep`` names input columns carried along (for the quarantine table).
    """
    if len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name}: path list has {len(paths)} entries for {len(spec.columns)} columns")
    # the parser stops after one value, so the text is parsed as the first of two array elements
    whole = F.concat(F.lit("["), F.col(text_col), F.lit(f',"{END}"]'))
    parsed = spread(df).select(*keep, F.col(text_col).alias("_text"), F.try_parse_json(whole).alias("_v"))
    texts = [F.try_variant_get(F.col("_v"), F.lit(p.replace("$", "$[0]", 1)), "string") for p in paths]
    complete = (F.try_variant_get("_v", F.lit("$[1]"), "string") == END) & F.try_variant_get("_v", F.lit("$[2]"), "variant").isNull() & F.schema_of_variant(F.try_variant_get("_v", F.lit("$[0]"), "variant")).startswith("OBJECT")
    extracted = parsed.select(
        *keep,
        "_text",
        F.coalesce(complete, F.lit(False)).alias("_object"),
        *[t.alias(f"_t{i}") for i, t in enumerate(texts)],
        *[_inexact_string(p, t).alias(f"_s{i}") for i, (p, t, c) in enumerate(zip(paths, texts, spec.columns)) if isinstance(c.dtype, T.IntegralType)],
    )
    type_bad: Column = F.lit(False)
    length_bad: Column = F.lit(False)
    for i, c in enumerate(spec.columns):
        t = F.col(f"_t{i}")
        type_bad = type_bad | F.coalesce(conversion_failed(t, c.dtype), F.lit(False))
        if isinstance(c.dtype, T.IntegralType):
            type_bad = type_bad | F.col(f"_s{i}")
        if c.max_bytes is not None:
            length_bad = length_bad | F.coalesce(utf8_bytes(t) > c.max_bytes, F.lit(False))
    reason = (
        F.when(~F.col("_object"), F.lit(MALFORMED)).when(type_bad, F.lit(TYPE)).when(length_bad, F.lit(LENGTH))
    )
    row = F.struct(
        *[F.col(k) for k in keep],
        F.col("_text"),
        *[convert_text(F.col(f"_t{i}"), c.dtype).alias(c.name) for i, c in enumerate(spec.columns)],
        reason.alias("_reason"),
    )
    # Catalyst pushes a filter on _reason through plain projections by inlining them, which would
    # parse every document once per rule. Emitting the row through a generator keeps such filters
    # above it, so each document is parsed exactly once.
    return extracted.select(F.inline(F.array(row)))


def good_rows(classified: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    return classified.where(F.col("_reason").isNull()).select(*spec.names, *keep)


def bad_rows(classified: DataFrame, keep: Sequence[str], text_name: str) -> DataFrame:
    return classified.where(F.col("_reason").isNotNull()).select(
        *keep, F.col("_text").alias(text_name), F.col("_reason").alias("reason")
    )


def require_all_good(classified: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`BadInput` if any document is bad (one aggregation over the whole input)."""
    counts = {r[0]: r[1] for r in classified.where(F.col("_reason").isNotNull()).groupBy("_reason").count().collect()}
    if counts:
        raise BadInput(spec.name, counts)


def cached(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
