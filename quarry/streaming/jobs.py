"""Streaming jobs: file streams processed with ``foreachBatch``.

Every job keeps its results under one root: keyed state tables are
:class:`BucketedState` (each batch rewrites only the hash buckets its rows
touch), logs are :class:`BatchLog` folders, one per batch.  Merges are order-independent
("first row per key", "latest row per key"), so the final tables equal the
batch jobs over all landed rows whatever the batch split, the arrival order
or the number of restarts.  No watermark is used, so no row is ever dropped
for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.quotes import decode_responses, with_status
from quarry.functions.track_docs import with_doc_fields
from quarry.operators.firsts import latest_by
from quarry.operators.periods import between_dates
from quarry.operators.pivots import share_of_total
from quarry.plans import recommend, tax
from quarry.plans.quotes import HISTORY_COLUMNS, latest_per_symbol
from quarry.session import workspace
from quarry.sources.exports import (
    TYPED_COLUMNS, classify_lines, parsed_payments, rejected_lines,
)
from quarry.sources.sinks import current_version, publish, publish_and_read, read_current
from quarry.streaming.batches import BatchLog, BucketedState, run_available, source_name, table_stream


# --- tax ----------------------------------------------------------------------------------


def refresh_tax_report(
    spark: SparkSession, source_dir: str, root: str,
    start=tax.PERIOD_START, end=tax.PERIOD_END, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the tax report current as payment files land under ``source_dir``.

    State: per (client, lower-cased tax type) the in-period row with the
    smallest row_seq seen so far, in hash buckets versioned by batch.  After
    each batch the touched buckets' report partials are recomputed and the
    report is rewritten from all partials.  Returns the latest report.
    """
    keys = ["client_id", "__type_key"]
    state = BucketedState(spark, f"{root}/state", keys)
    # Per bucket and tax type: the report's sums and non-null counts, so a
    # batch recomputes only the buckets it touched and the report adds up
    # at most one small partial per bucket.
    partials = BucketedState(spark, f"{root}/partials", keys)
    reports = BatchLog(spark, f"{root}/report")

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = between_dates(batch, "payment_date", start, end).select(
            *[F.col(c).cast("bigint").alias(c) if c == "amount_cents" else F.col(c)
              for c in tax.PAYMENT_COLUMNS],
            F.lower("tax_type").alias("__type_key"),
        )
        state.merge(rows, batch_id, lambda df: tax.keep_first_payments(df))
        touched = state.written_by(batch_id)
        if touched:
            kept = s.read.schema(rows.schema).parquet(*touched)
            partials.replace(report_partials(kept, state._bucket()), batch_id)
        report = report_from_partials(partials.read(PARTIAL_SCHEMA))
        reports.write(report, batch_id)

    stream = table_stream(spark, source_dir, "tax_payments", max_files_per_trigger)
    run_available(stream, handle, f"{root}/checkpoint")
    latest = reports.latest()
    if latest is None:
        return tax.report_from_kept(spark.createDataFrame([], stream.schema)).select(
            "tax_type", "payments", *tax.STATUS_CENTS, "total_cents", "share")
    return spark.read.parquet(latest[1])


PARTIAL_SCHEMA = StructType(
    [StructField("tax_type", StringType()), StructField("payments", LongType())]
    + [StructField(f"{c}_{part}", LongType()) for c in (*tax.STATUS_CENTS, "total_cents")
       for part in ("sum", "n")]
)


def report_partials(kept: DataFrame, bucket) -> DataFrame:
    """Per bucket and tax type: kept payments, and per status (and in total)
    the sum of amounts and the number of non-null amounts."""
    cells = []
    for status, name in (*zip(tax.STATUSES, tax.STATUS_CENTS), (None, "total_cents")):
        amount = F.col("amount_cents") if status is None else F.when(
            F.col("status") == status, F.col("amount_cents"))
        cells += [F.sum(amount).alias(f"{name}_sum"), F.count(amount).alias(f"{name}_n")]
    return kept.groupBy(bucket.alias(BucketedState.BUCKET), "tax_type").agg(
        F.count(F.lit(1)).alias("payments"), *cells
    )


def report_from_partials(parts: DataFrame) -> DataFrame:
    """Add the partials up; a cell with no non-null amounts is null."""
    sums = parts.groupBy("tax_type").agg(
        F.sum("payments").alias("payments"),
        *[F.sum(f"{c}_{p}").alias(f"{c}_{p}") for c in (*tax.STATUS_CENTS, "total_cents")
          for p in ("sum", "n")],
    )
    report = sums.select(
        "tax_type", "payments",
        *[F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum")).alias(c)
          for c in (*tax.STATUS_CENTS, "total_cents")],
    )
    return share_of_total(report, "total_cents").select(
        "tax_type", "payments", *tax.STATUS_CENTS, "total_cents", "share"
    )


def tax_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed payments into a fresh refresh root and return the report."""
    root = workspace(spark, "streams", "tax_report_refresh", source_name(data_dir))
    return refresh_tax_report(spark, data_dir, root)


# Export logs are partitioned by a hash bucket of the file id, so checking a
# batch against earlier loads reads only the buckets of its own files.
EXPORT_BUCKETS = 64
FILE_BUCKET = "__file_bucket"


def ingest_export_stream(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load export lines as they land into the typed table and the
    quarantine.  A (file_id, line_no) already loaded by an earlier batch is
    not loaded again.  Returns (typed rows, rejected lines)."""
    typed = BatchLog(spark, f"{root}/payments")
    rejects = BatchLog(spark, f"{root}/rejects")
    typed_schema = "file_id bigint, line_no int, client_id bigint, tax_type string, status string, " \
                   "payment_date date, row_seq bigint, amount_cents bigint"
    reject_schema = "file_id bigint, line_no int, reason string, line string"
    t_schema = spark.createDataFrame([], typed_schema).schema
    r_schema = spark.createDataFrame([], reject_schema).schema

    bucket = F.pmod(F.xxhash64("file_id"), F.lit(EXPORT_BUCKETS)).cast("int").alias(FILE_BUCKET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        lines = batch.dropDuplicates(["file_id", "line_no"]).withColumn(FILE_BUCKET, bucket).persist()
        # Only the buckets of this batch's files are read from earlier loads.
        touched = [r[0] for r in lines.select(FILE_BUCKET).distinct().collect()]
        earlier = typed.leaves(FILE_BUCKET, touched, before=batch_id)
        earlier += rejects.leaves(FILE_BUCKET, touched, before=batch_id)
        if earlier:
            seen = s.read.schema("file_id bigint, line_no int").parquet(*earlier)
            files = lines.select("file_id").distinct()
            seen = seen.join(files, "file_id", "left_semi")
            fresh = lines.join(seen, ["file_id", "line_no"], "left_anti")
        else:
            fresh = lines
        classified = classify_lines(fresh).persist()
        typed.write(parsed_payments(classified).withColumn(FILE_BUCKET, bucket), batch_id, [FILE_BUCKET])
        rejects.write(rejected_lines(classified).withColumn(FILE_BUCKET, bucket), batch_id, [FILE_BUCKET])
        classified.unpersist()
        lines.unpersist()

    stream = table_stream(spark, source_dir, "tax_export_lines", max_files_per_trigger)
    run_available(stream, handle, f"{root}/checkpoint")
    return typed.read_all(t_schema, FILE_BUCKET), rejects.read_all(r_schema, FILE_BUCKET)


def tax_extract_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed export lines into typed rows and a quarantine."""
    root = workspace(spark, "streams", "tax_extract_stream_ingest", source_name(data_dir))
    typed, _ = ingest_export_stream(spark, data_dir, root)
    return typed.select(*TYPED_COLUMNS)


# --- quotes -------------------------------------------------------------------------------


def upsert_latest_quotes(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest decoded quote per symbol, merged batch by batch; an older fetch
    landing later never replaces a newer one."""
    state = BucketedState(spark, f"{root}/latest", ["symbol"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_responses(batch).select(*HISTORY_COLUMNS).distinct()
        state.merge(decoded, batch_id, latest_per_symbol)

    stream = table_stream(spark, source_dir, "quote_responses", max_files_per_trigger)
    run_available(stream, handle, f"{root}/checkpoint")
    schema = decode_responses(spark.createDataFrame([], stream.schema)).select(*HISTORY_COLUMNS).schema
    return state.read(schema)


def quote_latest_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into the latest decoded quote per symbol."""
    root = workspace(spark, "streams", "quote_latest_upsert_stream", source_name(data_dir))
    return upsert_latest_quotes(spark, data_dir, root).select(
        "symbol", "fetch_id", "fetched_at", "status",
        "price", "daily_variation", "dividends", "market_cap", "trading_volume",
    )


def count_quote_statuses(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Fetches per hour and status as a stateful streaming aggregate.

    Fetch ids are de-duplicated in the state store, the counts are kept per
    (hour, status), and each batch writes the complete counts.
    """
    counts_log = BatchLog(spark, f"{root}/counts")
    stream = table_stream(spark, source_dir, "quote_responses", max_files_per_trigger)
    fetches = stream.dropDuplicates(["fetch_id"]).select("fetch_id", "fetched_at", "body", "error")
    counts = (
        with_status(fetches)
        .select(F.date_trunc("hour", "fetched_at").alias("hour"), "status")
        .groupBy("hour", "status")
        .agg(F.count(F.lit(1)).alias("fetches"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts_log.write(batch, batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = spark.createDataFrame([], "hour timestamp_ntz, status string, fetches bigint").schema
    return counts_log.read_latest(schema)


def quote_status_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into fetch counts per hour and status."""
    root = workspace(spark, "streams", "quote_status_counts_hourly", source_name(data_dir))
    return count_quote_statuses(spark, data_dir, root)


# --- tracks -------------------------------------------------------------------------------


def upsert_track_metadata(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest document per track id, merged batch by batch, then decoded."""
    state = BucketedState(spark, f"{root}/latest", ["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "body", "fetched_at")
        state.merge(rows, batch_id, lambda df: latest_by(df, ["id"], ["fetched_at", "body"]))

    stream = table_stream(spark, source_dir, "track_docs", max_files_per_trigger)
    run_available(stream, handle, f"{root}/checkpoint")
    latest = state.read(stream.select("id", "body", "fetched_at").schema)
    return with_doc_fields(latest).select("id", "status", "name", "image_count", "cover_url")


def track_metadata_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed documents into the latest decoded metadata per track."""
    root = workspace(spark, "streams", "track_metadata_stream_upsert", source_name(data_dir))
    return upsert_track_metadata(spark, data_dir, root)


def recommend_request_stream(
    spark: SparkSession, source_dir: str, index: DataFrame, root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer requests as they land against one fixed clustered index.

    The first call saves ``index`` with the stream's state and later calls
    keep to it, so a refreshed index never mixes with earlier answers.

    Each batch's answers are written once under its batch id, so a replayed
    batch adds nothing and a restart resumes after the last finished batch.
    """
    answers = BatchLog(spark, f"{root}/answers")
    if current_version(spark, f"{root}/labels") is None:  # written last
        saved = publish_and_read(index.select("id", "artists_song", "cluster", "scores"), f"{root}/index")
        publish(recommend.label_index(saved), f"{root}/labels")
    fixed, labels = read_current(spark, f"{root}/index"), read_current(spark, f"{root}/labels")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in answers.committed():
            return
        resolved = recommend.resolve(batch, labels)
        recs = recommend.recommend(resolved, fixed)
        answers.write(recs.select("request_id", "rank", "seed_id", "id", "dist"), batch_id)

    stream = table_stream(spark, source_dir, "seed_requests", max_files_per_trigger)
    run_available(stream, handle, f"{root}/checkpoint")
    schema = spark.createDataFrame(
        [], "request_id bigint, rank int, seed_id string, id string, dist double"
    ).schema
    return answers.read_all(schema)


def seed_request_stream_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed requests against the saved index of this catalogue."""
    from quarry.plans import tracks

    root = workspace(spark, "streams", "seed_request_stream_recommend", source_name(data_dir))
    index = tracks.learned_index(spark, data_dir)
    return recommend_request_stream(spark, data_dir, index, root)
