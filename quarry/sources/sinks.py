"""Versioned sinks: write to a fresh folder, serve it only once committed.

A destination folder holds one sub-folder per load, named
``v=<UTC timestamp>-<random>`` so that names sort by time.  Spark's file
committer writes ``_SUCCESS`` into a folder only when the whole job has
committed, so the served copy is the newest version that has it.  A load
that fails while reading its source or writing never gets a marker, and
readers keep seeing the previous copy.  Nothing is deleted: older versions
stay until an operator's retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, dest: str) -> list[str]:
    """Paths of the committed versions under ``dest``, oldest first."""
    fs, root = file_system(spark, dest)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)


def current_version(spark: SparkSession, dest: str) -> str | None:
    """Path of the served (newest committed) version, or None."""
    versions = committed_versions(spark, dest)
    return versions[-1] if versions else None


def publish(
    df: DataFrame,
    dest: str,
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of ``dest`` and return its path.

    The write goes to a folder no reader looks at until Spark commits it, so
    a failure anywhere in the source or the write leaves the served copy as
    it was.  An empty ``df`` still produces a version with its schema.
    """
    path = f"{dest.rstrip('/')}/{new_version_name()}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").save(path)
    return path


def read_current(
    spark: SparkSession, dest: str, fmt: str = "parquet", schema=None
) -> DataFrame:
    """Read the served version of ``dest``."""
    path = current_version(spark, dest)
    if path is None:
        raise FileNotFoundError(f"no committed version under {dest}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_and_read(df: DataFrame, dest: str, view: str | None = None) -> DataFrame:
    """Publish ``df`` as Parquet, then return (and optionally register) the
    committed copy, so later steps reuse it instead of recomputing it."""
    spark = df.sparkSession
    path = publish(df, dest)
    out = spark.read.parquet(path)
    if view:
        out.createOrReplaceTempView(view)
    return out
