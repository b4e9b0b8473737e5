"""Exactly-once micro-batch outputs on plain files.

``foreachBatch`` may run a batch again after a failure (the checkpoint
records a batch only once its function returned).  Each batch therefore
writes into ``b=<batch id>/a=<attempt>``; a batch is done once any of its
attempts has committed (Spark's ``_SUCCESS`` marker).  A replayed batch
finds its committed attempt and writes nothing, and a failed attempt is
simply never read.  Nothing is deleted.

A :class:`BatchLog` is either an append log (read every committed batch) or
a versioned state table (read the newest committed batch).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.sinks import MARKER, file_system


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A committed batch never changes (nothing is deleted), so batches
        # already found committed are not inspected again.
        self._known: dict[int, str] = {}

    def committed(self) -> dict[int, str]:
        """Batch id -> path of its committed attempt."""
        fs, root = file_system(self.spark, self.root)
        if not fs.exists(root):
            return dict(self._known)
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("b=")):
                continue
            batch = int(name[2:])
            if batch in self._known:
                continue
            for attempt in sorted(fs.listStatus(status.getPath()), key=lambda s: s.getPath().getName()):
                if attempt.isDirectory() and fs.exists(jpath(attempt.getPath(), MARKER)):
                    self._known[batch] = attempt.getPath().toString()
                    break
        return dict(self._known)

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as batch ``batch_id`` unless that batch is done."""
        done = self.committed()
        if batch_id in done:
            return done[batch_id]
        path = f"{self.root}/b={batch_id:012d}/a={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.committed()[batch_id]

    def latest(self) -> tuple[int, str] | None:
        done = self.committed()
        if not done:
            return None
        b = max(done)
        return b, done[b]

    def before(self, batch_id: int) -> str | None:
        """The newest committed version older than ``batch_id``."""
        done = {b: p for b, p in self.committed().items() if b < batch_id}
        return done[max(done)] if done else None

    def leaves(self, partition: str | None = None, values=None, before: int | None = None) -> list[str]:
        """Folders holding the rows of committed batches (older than
        ``before``).  For batches written with ``partition_by=[partition]``
        these are the partition folders, only those of ``values`` if given."""
        out = []
        fs, _ = file_system(self.spark, self.root)
        wanted = None if values is None else {str(v) for v in values}
        for batch, path in sorted(self.committed().items()):
            if before is not None and batch >= before:
                continue
            if partition is None:
                out.append(path)
                continue
            _, jpath = file_system(self.spark, path)
            for status in fs.listStatus(jpath):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{partition}="):
                    if wanted is None or name.split("=", 1)[1] in wanted:
                        out.append(status.getPath().toString())
        return out

    def read_all(self, schema: StructType, partition: str | None = None) -> DataFrame:
        """Every committed batch; ``partition`` names the column the batches
        were partitioned by (it is not part of the result)."""
        paths = self.leaves(partition)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, schema: StructType) -> DataFrame:
        last = self.latest()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(last[1])


def source_name(data_dir: str) -> str:
    """Folder name for the state of the streams over ``data_dir``: a second
    call finds what the first one left and handles only new files."""
    return "source-" + hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def table_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``source_dir``.

    Files named ``<table>.parquet`` or ``<table>-*.parquet``, and the part
    files of folders with such names, are picked up in arrival order; the
    schema is taken from the files already there.
    """
    pattern = f"{source_dir.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_available(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything that has landed, then stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BucketedState:
    """A keyed state table split into hash buckets, versioned by batch.

    Each batch rewrites only the buckets its rows fall in: it reads their
    newest versions, merges its rows with ``reduce`` and writes the result
    partitioned by bucket into ``b=<batch>/a=<attempt>/__bucket=<n>``.  The
    current state of a bucket is the newest committed batch folder holding
    it, so a batch costs the size of the buckets it touches, not the whole
    table, and a replayed batch writes nothing.
    """

    BUCKET = "__bucket"

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 64):
        self.log = BatchLog(spark, root)
        self.spark = spark
        self.keys = list(keys)
        self.buckets = buckets
        self._buckets_of: dict[int, dict[int, str]] = {}

    def _bucket(self):
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def bucket_paths(self, before: int | None = None) -> dict[int, str]:
        """Bucket -> folder of its newest version (older than ``before``)."""
        fs, _ = file_system(self.spark, self.log.root)
        out: dict[int, str] = {}
        for batch, path in sorted(self.log.committed().items()):
            if before is not None and batch >= before:
                continue
            if batch not in self._buckets_of:
                found = {}
                _, jpath = file_system(self.spark, path)
                for status in fs.listStatus(jpath):
                    name = status.getPath().getName()
                    if status.isDirectory() and name.startswith(f"{self.BUCKET}="):
                        found[int(name.split("=", 1)[1])] = status.getPath().toString()
                self._buckets_of[batch] = found
            out.update(self._buckets_of[batch])
        return out

    def merge(self, rows: DataFrame, batch_id: int, reduce) -> None:
        """Merge ``rows`` into the state as batch ``batch_id``."""
        if batch_id in self.log.committed():
            return
        tagged = rows.withColumn(self.BUCKET, self._bucket()).persist()
        touched = [r[0] for r in tagged.select(self.BUCKET).distinct().collect()]
        if touched:
            previous = self.bucket_paths(before=batch_id)
            paths = [previous[b] for b in touched if b in previous]
            fresh = tagged.drop(self.BUCKET)
            if paths:
                old = self.spark.read.schema(fresh.schema).parquet(*paths)
                fresh = old.unionByName(fresh)
            merged = reduce(fresh).withColumn(self.BUCKET, self._bucket())
            path = f"{self.log.root}/b={batch_id:012d}/a={uuid.uuid4().hex}"
            merged.write.partitionBy(self.BUCKET).mode("errorifexists").parquet(path)
        tagged.unpersist()

    def written_by(self, batch_id: int) -> list[str]:
        """Bucket folders that batch ``batch_id`` wrote (empty if none)."""
        if batch_id not in self.log.committed():
            return []
        self.bucket_paths()
        return list(self._buckets_of.get(batch_id, {}).values())

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` (holding the bucket column) as the new version of the
        buckets it covers, replacing them instead of merging."""
        if batch_id in self.log.committed():
            return
        path = f"{self.log.root}/b={batch_id:012d}/a={uuid.uuid4().hex}"
        df.write.partitionBy(self.BUCKET).mode("errorifexists").parquet(path)

    def read(self, schema: StructType) -> DataFrame:
        paths = list(self.bucket_paths().values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
