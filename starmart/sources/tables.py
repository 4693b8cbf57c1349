"""Reading the raw input tables (parquet) of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs a load reads: parsed app events, the parsed song catalogue, the later raw JSON
# batch of events with its path list, the raw JSON song documents and the source bucket listing.
EVENT_LOG = "event_log"
SONG_RECORDS = "song_records"
EVENT_JSON = "event_json"
JSON_PATHS = "json_paths"
SONG_JSON = "song_json"
BUCKET_OBJECTS = "bucket_objects"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
