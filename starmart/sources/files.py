"""Small file-system steps on the shared folder: existence checks, markers and removing our own output.

These go through Hadoop's FileSystem API of the running session, so they work the same on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder or file this process created earlier in the same run (never a caller's data)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file. It replaces an older one in one step, so a reader or a restart sees
    either text, never an empty file."""
    fs, new = _fs_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(new, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 1)
    options[0] = getattr(jvm, "org.apache.hadoop.fs.Options$Rename").OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file (read directly, without a Spark job)."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly inside ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly inside ``path``; names that begin with '_' or '.' hold no rows."""
    fs, p = _fs_path(spark, path)
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]
    return [n for n in names if n[0] not in "_."]
