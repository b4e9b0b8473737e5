"""The table-copy job and its companions over the subscriptions table.

The copy replaces the destination in full, but only by publishing a new
version: the served copy switches when the write has committed, so a source
that fails to read leaves the previous copy in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.pivots import share_of_total
from quarry.session import workspace
from quarry.sources.delimited import export_lines, write_export
from quarry.sources.sinks import publish, publish_and_read, read_current
from quarry.sources.tables import read_table


def source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source subscriptions table."""
    return read_table(spark, data_dir, "subscriptions")


def full_refresh(df: DataFrame, dest: str) -> tuple[str, int]:
    """Publish ``df`` as the new full copy at ``dest``.

    Returns the committed version's path and its row count, counted from
    the committed files (Parquet footers), not by re-reading the source.
    """
    spark = df.sparkSession
    path = publish(df, dest)
    rows = spark.read.parquet(path).count()
    return path, rows


def subscriptions_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the whole source table over the destination; log the row count;
    return the destination's rows."""
    dest = workspace(spark, "subscriptions", "copy")
    path, rows = full_refresh(source(spark, data_dir), dest)
    log = spark.createDataFrame([(path, rows)], "version string, rows bigint").withColumn(
        "copied_at", F.current_timestamp()
    )
    publish(log, workspace(spark, "subscriptions", "copy_log"))
    return read_current(spark, dest)


def subscriptions_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the copy as comma-separated text with a header; return its lines.

    A quoted line break stays inside its row's line.
    """
    rows = source(spark, data_dir)
    write_export(rows, workspace(spark, "subscriptions", "export"))
    return export_lines(rows)


def subscriptions_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, inactive and unknown counts per plan, with fee totals and shares."""
    df = source(spark, data_dir)

    def count_when(cond):
        n = F.count(F.when(cond, F.lit(1)))
        return F.when(n > 0, n)

    summary = df.groupBy("plan").agg(
        count_when(F.col("active") == F.lit(True)).alias("active_n"),
        count_when(F.col("active") == F.lit(False)).alias("inactive_n"),
        count_when(F.col("active").isNull()).alias("unknown_n"),
        F.sum("monthly_fee").alias("fee_total"),
    )
    return share_of_total(summary, "fee_total")


def table_changes(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Rows in which ``source`` and ``copy`` differ, matched by a unique ``key``.

    Returns the key, ``change`` ('added', 'removed' or 'changed'), the names of
    the differing columns in table order (null unless changed) and the source
    row as ``new``.  Null equals null and differs from every value.
    """
    columns = [c for c in source.columns if c != key]
    row = F.struct(*[F.col(c) for c in source.columns])
    new = source.select(F.col(key).alias("new_key"), row.alias("new"))
    old = copy.select(F.col(key).alias("old_key"), row.alias("old"))
    both = new.join(old, F.col("new_key").eqNullSafe(F.col("old_key")), "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns
    ]))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.size(differing) > 0, "changed")
    )
    return both.select(
        F.when(F.col("new").isNull(), F.col("old_key")).otherwise(F.col("new_key")).alias(key),
        change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"), "new",
    ).where(F.col("change").isNotNull())


def incremental_copy(source: DataFrame, dest: str, key: str) -> DataFrame:
    """Bring the copy at ``dest`` up to date and return what changed.

    The changes are written first, so the source is read once; the new copy
    is the old one with them applied, and is served once it is complete.
    Without changes the served copy stays.
    """
    spark = source.sparkSession
    copy = read_current(spark, dest)
    changes = publish_and_read(table_changes(source, copy, key), f"{dest}_changes")
    if not changes.isEmpty():
        same = copy[key].eqNullSafe(changes[key])
        publish(
            copy.join(changes, same, "left_anti").unionByName(
                changes.where(F.col("new").isNotNull()).select("new.*")
            ),
            dest,
        )
    return changes.select(key, "change", "changed_columns")
