"""The source object store as a table: its data files, and file and byte counts per folder.

The listing may come from the object store's inventory (a table of keys, sizes and times) or from
:func:`list_files`, which lists a folder tree with Spark's ``binaryFile`` source without reading any
file content. A key ending in '/' is a folder marker, not a file. A file's folder is its key up to and
including the last '/'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import BUCKET_OBJECTS, read_table


def is_marker() -> F.Column:
    return F.col("object_key").endswith("/")


def folder_of(key: F.Column) -> F.Column:
    """The key up to and including its last '/', or '' for a key with none."""
    return F.regexp_extract(key, r"(?s)^(.*/)", 1)


def manifest(listing: DataFrame) -> DataFrame:
    """One row per file (folder markers left out): object_key, folder, file_name, size, modified."""
    files = listing.where(~is_marker())
    folder = folder_of(F.col("object_key"))
    return files.select(
        "object_key",
        folder.alias("folder"),
        F.substring(F.col("object_key"), F.length(folder) + 1, 1 << 30).alias("file_name"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        "last_modified",
    )


def folder_counts(listing: DataFrame) -> DataFrame:
    """Files and bytes directly inside each folder; marker-only folders count 0."""
    files = manifest(listing).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )
    markers = listing.where(is_marker()).select(F.col("object_key").alias("folder")).distinct()
    return (
        files.join(markers, "folder", "full")
        .select(
            "folder",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` as (object_key relative to root, size_bytes, last_modified).

    Uses the ``binaryFile`` source with recursive lookup; only metadata columns are selected, so
    file contents are never read. Spark's file listing skips names starting with '_' or '.'.
    """
    prefix = root.rstrip("/") + "/"
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    plain = prefix.removeprefix("file:")
    return df.select(
        F.when(path.startswith(plain), F.substring(path, len(plain) + 1, 1 << 30)).otherwise(F.col("path")).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def source_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest(read_table(spark, source_dir, BUCKET_OBJECTS))


def source_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return folder_counts(read_table(spark, source_dir, BUCKET_OBJECTS))


SOURCE_MANIFEST_SQL = """
SELECT object_key, regexp_extract(object_key, '^(.*/)', 1) AS folder,
       substr(object_key, length(regexp_extract(object_key, '^(.*/)', 1)) + 1) AS file_name, size_bytes, last_modified
FROM bucket_objects WHERE NOT ends_with(object_key, '/')
"""

SOURCE_FILE_COUNTS_SQL = """
WITH f AS (SELECT regexp_extract(object_key, '^(.*/)', 1) AS folder, size_bytes FROM bucket_objects
           WHERE NOT ends_with(object_key, '/')),
d AS (SELECT folder FROM f UNION SELECT object_key FROM bucket_objects WHERE ends_with(object_key, '/'))
SELECT d.folder, count(f.folder) AS n_files, CAST(coalesce(sum(f.size_bytes), 0) AS BIGINT) AS total_bytes
FROM d LEFT JOIN f ON f.folder = d.folder GROUP BY d.folder
"""
