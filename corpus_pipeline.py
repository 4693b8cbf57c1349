"""Clean a corpus of documents step by step and put it in training order.

Each stage reads what the one before it kept and returns documents with the same columns; the last adds
the training order. ``run`` stores the result of every stage as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.quality_rules import judge_quality
from starmart.llm.secret_scan import redacted, scan_secrets
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

ANYWHERE = 3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null and empty texts do. Repeated rows stay repeated."""
    return judge_quality(docs, read_table(spark, sf_dir, "labels"), with_row=True).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-copies: one row of each group stays, that with the smallest doc_id. Texts without words stay.

    As doc_id may be null or repeated, rows get keys of their own. They are stored with them, so that a task
    that runs again sees the same ones."""
    folder = new_work_dir(spark, "near-rows")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), new_work_dir(spark, "near"))
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key")
    first = rows.join(groups, F.col("key") == F.col("_key")).groupBy("component_id").agg(F.min_by("key", order).alias("_first"))
    return rows.join(first, F.col("key") == F.col("_first"), "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of more than ANYWHERE words.

    Shorter items, such as "Yes", stand in any text. Equal texts contain the same items, so texts are told
    apart by a hash, whatever their doc_id; null and empty texts stay."""
    text_hash = F.xxhash64("row.text")
    rows = docs.select(F.struct("*").alias("row"))
    found = find_leaks(rows.select(text_hash.alias("doc_id"), "row.text"), read_table(spark, sf_dir, "benchmark"))
    leaks = found.where(F.col("leaked") & (F.col("n_item_words") > ANYWHERE)).select(F.col("doc_id").alias("hash")).distinct()
    return rows.join(leaks, text_hash == F.col("hash"), "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, and correct the column n_chars if there is one; every row stays."""
    found = scan_secrets(docs, with_row=True)
    text = redacted(F.col("row.text"), F.col("secrets"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.col("row.n_chars") - F.length("row.text") + F.length(text)
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in a training order with tempered source weights; every row is read at least once."""
    return mix_sources(docs, new_work_dir(spark, "mix"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the training order."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
