"""Fetch jobs: quote documents per requested symbol and metadata documents
per track id, landed raw for the decoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.quotes import MEASURES, decode_responses, normalise_symbol
from quarry.functions.track_docs import with_doc_fields
from quarry.operators.firsts import latest_by
from quarry.plans import tracks
from quarry.plans.quotes import QUOTE_BASE_URL
from quarry.plans.recommend import track_metadata
from quarry.session import workspace
from quarry.sources.fetch import FETCH_SCHEMA, fetch_documents, http_transport
from quarry.sources.sinks import publish, publish_and_read
from quarry.sources.tables import read_table
from quarry.streaming.batches import BatchLog, source_name

TRACK_BASE_URL = "https://tracks.example.test/v1/tracks"
TIMEOUT_SECONDS = 5.0


def fetch_quotes(
    spark: SparkSession, data_dir: str, base_url: str = QUOTE_BASE_URL,
    timeout: float = TIMEOUT_SECONDS, concurrency: int | None = None, transport=http_transport,
) -> DataFrame:
    """One quote document per distinct requested symbol, landed raw."""
    req = read_table(spark, data_dir, "symbol_requests")
    symbols = req.select(normalise_symbol(F.col("symbol")).alias("symbol"))
    fetched = fetch_documents(symbols, "symbol", base_url, timeout, concurrency=concurrency,
                              transport=transport)
    landed = fetched.withColumnRenamed("key", "symbol").withColumn(
        "fetch_id", F.xxhash64("symbol", "fetched_at")
    )
    return publish_and_read(landed, workspace(spark, "quotes", "fetched"))


def collect_quotes(spark: SparkSession, data_dir: str, **service) -> DataFrame:
    """One whole collector run: fetch every requested symbol, land each answer
    as a new version beside those of earlier runs, and decode what landed.

    ``service`` holds the settings of :func:`fetch_quotes`.
    """
    landed = fetch_quotes(spark, data_dir, **service)
    return decode_responses(landed).select("symbol", "status", *MEASURES)


def fetch_track_metadata(
    spark: SparkSession, data_dir: str, base_url: str = TRACK_BASE_URL,
    headers: dict | None = None, timeout: float = TIMEOUT_SECONDS,
    concurrency: int | None = None, transport=http_transport,
) -> DataFrame:
    """One metadata document per catalogued track id, landed raw.
    Credentials travel in ``headers`` from the caller."""
    ids = tracks.catalogue(spark, data_dir).select("id")
    fetched = fetch_documents(ids, "id", base_url, timeout, headers, concurrency, transport)
    return publish_and_read(fetched.withColumnRenamed("key", "id"), workspace(spark, "tracks", "fetched_docs"))


def backfill_track_metadata(
    spark: SparkSession, data_dir: str, root: str | None = None, keys_per_batch: int = 10_000,
    base_url: str = TRACK_BASE_URL, headers: dict | None = None, timeout: float = TIMEOUT_SECONDS,
    concurrency: int | None = None, transport=http_transport,
) -> DataFrame:
    """Fetch metadata for every catalogued track without a usable document.

    Answers land in batches of about ``keys_per_batch`` tracks.  After a stop,
    the next run fetches only tracks without a landed answer; a failed fetch is
    no answer and is tried again.  Earlier answers are kept.  Returns one
    decoded row per track that had no usable document.
    """
    root = root or workspace(spark, "tracks", "backfill", source_name(data_dir))
    usable = track_metadata(spark, data_dir).where(F.col("status") == "ok").select("id")
    wanted = publish_and_read(
        tracks.catalogue(spark, data_dir).select("id").distinct().join(usable, "id", "left_anti"), f"{root}/wanted"
    )
    log = BatchLog(spark, f"{root}/answers")
    schema = spark.createDataFrame([], FETCH_SCHEMA).schema
    answered = log.read_all(schema).where(F.col("body").isNotNull()).select(F.col("key").alias("id"))
    waiting = wanted.join(answered, "id", "left_anti")
    parts = -(-waiting.count() // keys_per_batch)
    if parts:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        queue = spark.read.parquet(publish(waiting.select("id", part), f"{root}/queue", partition_by=["part"]))
        first = max(log.committed(), default=-1) + 1
        for i in range(parts):
            batch = queue.where(F.col("part") == i)
            log.write(
                fetch_documents(batch, "id", base_url, timeout, headers, concurrency, transport), first + i
            )
    landed = latest_by(
        log.read_all(schema).where(F.col("body").isNotNull()).select(F.col("key").alias("id"), "body", "fetched_at"),
        ["id"], ["fetched_at", "body"],
    )
    decoded = with_doc_fields(wanted.join(landed, "id", "left"))
    status = F.when(F.col("status") == "missing", "fetch_error").otherwise(F.col("status"))
    return decoded.select("id", status.alias("status"), "name", "image_count", "cover_url")
