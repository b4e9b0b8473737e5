"""Intermediate tables in the shared checkpoint folder.

Steps that are read more than once are written as Parquet under
``spark.checkpoint.dir`` and read back.  That cuts the lineage, survives the
loss of executors, and gives the next join a measured size to plan with.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


_BROADCAST_ROWS = 1_000_000  # two numbers a row: some tens of megabytes
_ROWS_READ = 256  # texts, and their token ids, that a task holds after reading


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand rows to Python about ``size`` bytes at a time while this is open.

    Spark's own limits count rows, and thousands of long texts take much
    memory on both sides.  So Parquet files are read fewer rows at a time too.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(size),
        "spark.sql.parquet.columnarReaderBatchSize": str(_ROWS_READ),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_parts(df: DataFrame, name: str, part: str) -> DataFrame:
    """Like ``stage``, in one folder per value of ``part``, so that a filter on it reads only its rows."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(part).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows named in ``dropped`` (columns ``id`` and ``mark``).

    ``mark`` is ``text_mark`` of the row's text, so a null or repeated id
    drops only the rows with that text.  All columns stay as they are.
    """
    gone = stage(dropped.select("id", "mark").distinct(), "dropped")
    if gone.count() <= _BROADCAST_ROWS:
        gone = F.broadcast(gone)
    same = docs[id_col].eqNullSafe(gone["id"]) & (text_mark(docs[text_col]) == gone["mark"])
    return docs.join(gone, same, "left_anti")


def text_mark(text: Column) -> Column:
    """Hash that tells rows with the same id but different texts apart."""
    return F.xxhash64(text)
