"""The operators applied to whole tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.embedding_groups import near_vectors
from starmart.llm.filter_audit import audit_filters
from starmart.llm.lattice import score_texts
from starmart.llm.license_scan import license_digest, scan_licenses
from starmart.llm.mixing import mix_sources, n_tokens
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.paragraphs import repeated_text
from starmart.llm.quality_rules import judge_quality
from starmart.llm.repeated_strings import remove_repeated
from starmart.llm.secret_scan import scan_secrets, secret_digest
from starmart.llm.target_resampling import resample
from starmart.llm.warc import archive_pages, read_records
from starmart.session import new_work_dir
from starmart.sources.tables import read_table


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return license_digest(scan_licenses(read_table(spark, source_dir, "documents")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A training order in which no source is read over twice as often as another."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, new_work_dir(spark, "mix"))
    return mixed.select("doc_id", "source", n_tokens(F.col("text")).alias("n_tokens"), "weight", "copy", "block", "position")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other values."""
    found = find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.where("leaked").drop("consistent", "leaked")


def paragraph_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paragraphs and passages that repeat across documents, with the one that stays."""
    return repeated_text(read_table(spark, source_dir, "documents"), new_work_dir(spark, "paragraphs"))


def quality_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_digest(scan_secrets(read_table(spark, source_dir, "documents")))


def repeated_string_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    cut = remove_repeated(read_table(spark, source_dir, "documents"), new_work_dir(spark, "strings"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with a similarity of 85% or more over windows of three words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), new_work_dir(spark, "near"), words=3, percent=85)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back."""
    index = archive_pages(read_table(spark, source_dir, "pages"), new_work_dir(spark, "warc"), min_bytes=0)
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents, a fifth of which the model has not seen."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, source_dir, "documents"), held_out, new_work_dir(spark, "scores"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five document filters remove, keep and lose in each of their 120 orders, per source."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), new_work_dir(spark, "audit"))


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, source_dir, "embeddings"), new_work_dir(spark, "vectors"))


def target_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), new_work_dir(spark, "resample"))
