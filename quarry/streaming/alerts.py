"""Price alerts over quotes as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.quotes import decode_responses
from quarry.operators.firsts import latest_by
from quarry.operators.price_moves import price_moves
from quarry.session import workspace
from quarry.streaming.batches import BatchLog, BucketedState, run_available, source_name, table_stream

ALERTS = (
    "fetch_id long, symbol string, fetched_at timestamp_ntz, reference_price double, price double, change double"
)
PLACES = "symbol string, fetched_at timestamp_ntz, fetch_id long, reference double"


def watch_prices(
    spark: SparkSession, source_dir: str, root: str, threshold: float = 0.1, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append an alert for every price that moved by more than ``threshold``
    since the symbol's last alert; return all alerts.

    Responses must land in order of time.  The state keeps each symbol's
    reference and last fetch, so fetches that land again are passed over.
    """
    alerts = BatchLog(spark, f"{root}/alerts")
    state = BucketedState(spark, f"{root}/references", ["symbol"])
    places = spark.createDataFrame([], PLACES).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = list(state.bucket_paths(before=batch_id).values())
        session = batch.sparkSession
        known = session.read.schema(places).parquet(*before) if before else session.createDataFrame([], places)
        last = known.select("symbol", "reference", F.struct("fetched_at", "fetch_id").alias("last"))
        fetches = (
            decode_responses(batch).where("status = 'ok' and price > 0")
            .select("symbol", "fetched_at", "fetch_id", "price").dropDuplicates(["fetch_id"])
            .join(last, "symbol", "left")
            .where(F.col("last").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("last")))
            .drop("reference", "last").persist()
        )
        moved, references = price_moves(fetches, known, threshold)
        alerts.write(moved, batch_id)
        seen = latest_by(fetches.select("symbol", "fetched_at", "fetch_id"), ["symbol"], ["fetched_at", "fetch_id"])
        newest = seen.join(references, "symbol").select(*places.names)
        state.merge(newest, batch_id, lambda rows: latest_by(rows, ["symbol"], ["fetched_at", "fetch_id"]))
        fetches.unpersist()

    run_available(table_stream(spark, source_dir, "quote_responses", max_files_per_trigger), handle, f"{root}/checkpoint")
    return alerts.read_all(spark.createDataFrame([], ALERTS).schema)


def price_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for all landed quotes; a later call handles only new files."""
    return watch_prices(spark, data_dir, workspace(spark, "streams", "price_alerts", source_name(data_dir)))
