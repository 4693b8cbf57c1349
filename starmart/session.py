"""Where jobs keep their tables and intermediate copies: the cluster's shared checkpoint folder.

Jobs never write to a machine-local temporary folder. They read ``spark.checkpoint.dir`` (or the
checkpoint folder set on the SparkContext) from the session and work under it, so every executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting; raises if none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made inside remove their shuffle files when they end.

    Otherwise these files stay until the driver collects garbage, which a driver with little to do seldom does;
    a job of many steps then keeps the files of all of them."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
