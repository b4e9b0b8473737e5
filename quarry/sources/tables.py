"""Reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``.

    The scan is lazy: later projections and filters are pushed into it.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
