"""Every past state of a copied table, as versions with the dates they were valid.

Loading a copy compares it with the versions still valid, in one join.  What
ended is appended and never written again; what is valid is written anew.
Both parts of a load are committed together, so a failed load leaves the
history as it was, and a copy that is loaded again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from quarry.streaming.batches import BatchLog

ENDED = "__ended"


def _valid(log: BatchLog, schema: StructType) -> DataFrame:
    """The versions still valid after the last load."""
    last = log.latest()
    paths = [p for p in log.leaves(ENDED, ["false"]) if last and p.startswith(f"{last[1]}/")]
    return log.spark.read.schema(schema).parquet(*paths) if paths else log.spark.createDataFrame([], schema)


def _schema(columns: StructType) -> StructType:
    return StructType(list(columns)).add("valid_from", DateType()).add("valid_to", DateType())


def load_copy(copy: DataFrame, dest: str, taken_on: dt.date, key: str) -> None:
    """Add the copy taken on ``taken_on`` to the history at ``dest``.

    ``key`` must be unique in the copy.  Null equals null and differs from
    every value.  Copies must be loaded in the order of their dates.
    """
    log = BatchLog(copy.sparkSession, dest)
    number = taken_on.toordinal()
    last = log.latest()
    if number in log.committed():
        return
    if last and last[0] > number:
        raise ValueError(f"a copy later than {taken_on} is loaded already")
    row = F.struct(*copy.columns)
    new = copy.select(F.col(key).alias("new_key"), row.alias("new"))
    old = _valid(log, _schema(copy.schema)).select(F.col(key).alias("old_key"), row.alias("old"), "valid_from")
    day, never = F.lit(taken_on), F.lit(None).cast("date")

    def version(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.alias("valid_from"), end.alias("valid_to"))

    changed = F.array(version("old", F.col("valid_from"), day), version("new", day, never))
    versions = F.when(
        F.col("new").eqNullSafe(F.col("old")), F.array(version("old", F.col("valid_from"), never))
    ).otherwise(F.filter(changed, lambda v: v["row"].isNotNull()))
    both = new.join(old, F.col("new_key").eqNullSafe(F.col("old_key")), "full")
    log.write(
        both.select(F.inline(versions)).select(
            "row.*", "valid_from", "valid_to", F.col("valid_to").isNotNull().alias(ENDED)
        ),
        number, [ENDED],
    )


def read_history(spark: SparkSession, dest: str, columns: StructType) -> DataFrame:
    """All versions: ``columns``, ``valid_from`` and ``valid_to`` (null while valid)."""
    log, schema = BatchLog(spark, dest), _schema(columns)
    ended = log.leaves(ENDED, ["true"])
    valid = _valid(log, schema)
    return spark.read.schema(schema).parquet(*ended).unionByName(valid) if ended else valid
