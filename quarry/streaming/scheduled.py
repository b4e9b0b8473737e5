"""The tax report refreshed on a schedule, one run per month of landed payments.

A file stream deals newly landed payments into monthly folders and remembers
which files it has read.  Each month that has unread rows then gets one run,
in time order: it reads that month's rows only, merges them into the kept
payments, rewrites the report and adds a line to the run log.

A run is finished once its log line is committed.  One that was stopped
before that is done again from the kept payments of the run before it, so a
stop, a restart or a repeated call changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.periods import between_dates, period_condition
from quarry.plans import tax
from quarry.session import workspace
from quarry.streaming.batches import BatchLog, run_available, source_name, table_stream

_FOLDER = re.compile(r"b=(\d+)/a=\w+/run_month=([-\w]+)$")
RUNS = (
    "run int, run_month date, rows_read long, keys_added long, keys_replaced long, payments long, total_cents long"
)


def scheduled_refresh(
    spark: SparkSession, source_dir: str, root: str, start=tax.PERIOD_START, end=tax.PERIOD_END
) -> DataFrame:
    """Run every month that has unread payments and return the log, a row per month.

    Rows that land in a month after its run get a further run; the log then
    adds up what the month's runs read and changed, and shows the payments
    and total after the last one.
    """
    landed, kept = BatchLog(spark, f"{root}/landed"), BatchLog(spark, f"{root}/kept")
    reports, runs = BatchLog(spark, f"{root}/report"), BatchLog(spark, f"{root}/runs")

    def deal(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc("landed_at", "month").alias("run_month")
        landed.write(batch.select(*tax.PAYMENT_COLUMNS, month), batch_id, ["run_month"])

    stream = table_stream(spark, source_dir, "tax_payments").select(*tax.PAYMENT_COLUMNS)
    run_available(stream, deal, f"{root}/checkpoint")

    folders = sorted((_FOLDER.search(path).groups(), path) for path in landed.leaves("run_month"))
    log = runs.latest()
    last = spark.read.schema(RUNS).parquet(log[1]).orderBy(F.desc("run")).first() if log else None
    payments, total = (last.payments, last.total_cents) if last else (0, None)
    lines = []

    def close(run: int) -> None:
        table = spark.createDataFrame(lines, RUNS.replace("date", "string"))
        runs.write(table.withColumn("run_month", F.col("run_month").cast("date")).coalesce(1), run)
        lines.clear()

    for run, ((_, month), path) in enumerate(folders):
        if last and run <= last.run:
            continue
        rows = spark.read.schema(stream.schema).parquet(path)
        size = rows.agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(period_condition(rows, "payment_date", start, end)).alias("in_period"),
        ).first()
        added = replaced = 0
        if size.in_period:
            fresh = between_dates(rows, "payment_date", start, end).withColumn("run", F.lit(run))
            before = kept.before(run)
            known = spark.read.schema(fresh.schema).parquet(before).unionByName(fresh) if before else fresh
            now = spark.read.schema(fresh.schema).parquet(kept.write(tax.keep_first_payments(known), run))
            sums = now.agg(
                F.count(F.lit(1)).alias("payments"), F.sum("amount_cents").alias("total"),
                F.count_if(F.col("run") == run).alias("taken"),
            ).first()
            # Rows kept from this run either brought a new key or replaced an older row.
            added = sums.payments - payments
            replaced = sums.taken - added
            payments, total = sums.payments, sums.total
            reports.write(tax.report_from_kept(now), run)
        month = None if month.startswith("__") else month  # rows without a landing time
        lines.append((run, month, size.read, added, replaced, payments, total))
        if size.in_period:  # months that change nothing are logged with the next one that does
            close(run)
    if lines:
        close(lines[-1][0])
    latest = F.max_by(F.struct("payments", "total_cents"), "run").alias("latest")
    return runs.read_all(spark.createDataFrame([], RUNS).schema).groupBy("run_month").agg(
        *[F.sum(c).alias(c) for c in ("rows_read", "keys_added", "keys_replaced")], latest
    ).select("run_month", "rows_read", "keys_added", "keys_replaced", "latest.payments", "latest.total_cents")


def tax_report_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log of the scheduled refresh over the landed payments."""
    return scheduled_refresh(
        spark, data_dir, workspace(spark, "streams", "tax_report_schedule", source_name(data_dir))
    )
