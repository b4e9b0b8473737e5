"""Streaming jobs equal their batch counterparts over any split and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import quotes, recommend, tax, tax_exports, tracks
from quarry.streaming import jobs
from quarry.streaming.batches import BatchLog

from .compare import assert_same_rows


def land(table: str, src_dir: str, dest: str, parts: int, order_by: str, upto: int | None = None):
    """Split ``table`` into ``parts`` files in ``order_by`` order and land
    the first ``upto`` of them in ``dest``."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    data = data.sort_by([(order_by, "ascending")])
    chunk = -(-data.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(dest, f"{table}-{i:05d}.parquet")
        if not os.path.exists(path):
            pq.write_table(data.slice(i * chunk, chunk), path)


@pytest.fixture
def dirs():
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return landing, os.path.join(base, "out")


def test_tax_report_refresh_with_restart(spark, sf_dir, dirs):
    landing, root = dirs
    land("tax_payments", sf_dir, landing, 6, "landed_at", upto=3)
    jobs.refresh_tax_report(spark, landing, root, max_files_per_trigger=1)
    land("tax_payments", sf_dir, landing, 6, "landed_at")
    got = jobs.refresh_tax_report(spark, landing, root, max_files_per_trigger=2)
    want = tax.report_from_kept(tax.period_dedup(spark, sf_dir)).select(*got.columns)
    assert_same_rows(got, want.toPandas())


def test_export_stream_ingest(spark, sf_dir, dirs):
    landing, root = dirs
    land("tax_export_lines", sf_dir, landing, 5, "landed_at", upto=2)
    jobs.ingest_export_stream(spark, landing, root, max_files_per_trigger=1)
    land("tax_export_lines", sf_dir, landing, 5, "landed_at")
    typed, rejects = jobs.ingest_export_stream(spark, landing, root)
    assert_same_rows(typed, tax_exports.tax_extract_ingest(spark, sf_dir).toPandas())
    assert_same_rows(rejects, tax_exports.tax_extract_rejects(spark, sf_dir).toPandas())


def test_quote_streams(spark, sf_dir, dirs):
    landing, root = dirs
    # Land in reverse time order: older fetches arrive later.
    land("quote_responses", sf_dir, landing, 4, "fetch_id", upto=2)
    jobs.upsert_latest_quotes(spark, landing, root + "/latest", max_files_per_trigger=1)
    jobs.count_quote_statuses(spark, landing, root + "/counts", max_files_per_trigger=1)
    land("quote_responses", sf_dir, landing, 4, "fetch_id")
    latest = jobs.upsert_latest_quotes(spark, landing, root + "/latest")
    want = quotes.latest_per_symbol(quotes.history(spark, sf_dir))
    assert_same_rows(latest.select(*want.columns), want.toPandas())
    counts = jobs.count_quote_statuses(spark, landing, root + "/counts")
    want_counts = quotes.history(spark, sf_dir).groupBy(
        F.date_trunc("hour", "fetched_at").alias("hour"), "status").agg(F.count(F.lit(1)).alias("fetches"))
    assert_same_rows(counts, want_counts.toPandas())


def test_track_metadata_upsert(spark, sf_dir, dirs):
    landing, root = dirs
    land("track_docs", sf_dir, landing, 3, "id")
    got = jobs.upsert_track_metadata(spark, landing, root, max_files_per_trigger=1)
    assert_same_rows(got, recommend.track_metadata_extract(spark, sf_dir).toPandas())


def test_request_stream_matches_batch(spark, sf_dir, dirs):
    landing, root = dirs
    index = tracks.build_index(spark, sf_dir, root + "/index")
    land("seed_requests", sf_dir, landing, 3, "requested_at", upto=1)
    jobs.recommend_request_stream(spark, landing, index, root, max_files_per_trigger=1)
    land("seed_requests", sf_dir, landing, 3, "requested_at")
    got = jobs.recommend_request_stream(spark, landing, index, root)
    resolved = recommend.resolve(recommend.requests(spark, sf_dir), recommend.label_index(index))
    want = recommend.recommend(resolved, index).select(*got.columns)
    assert_same_rows(got, want.toPandas())


def test_replayed_batch_changes_nothing(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="log-"))
    first = log.write(spark.range(3), 7)
    again = log.write(spark.range(5), 7)
    assert first == again and spark.read.parquet(first).count() == 3


def test_bucketed_state_rewrites_only_touched_buckets(spark):

    from quarry.operators.firsts import latest_by
    from quarry.streaming.batches import BucketedState

    root = tempfile.mkdtemp(prefix="state-")
    state = BucketedState(spark, root, ["k"], buckets=8)
    def reduce(df):
        return latest_by(df, ["k"], ["v"])
    first = spark.createDataFrame([(f"k{i}", i) for i in range(40)], "k string, v int")
    state.merge(first, 0, reduce)
    state.merge(spark.createDataFrame([("k1", 100)], "k string, v int"), 1, reduce)
    # The second batch wrote one bucket only; a replay of it writes nothing.
    assert len(state.bucket_paths()) == 8
    assert sum(1 for p in state.bucket_paths().values() if "b=000000000001" in p) == 1
    state.merge(spark.createDataFrame([("k1", 5)], "k string, v int"), 1, reduce)
    got = {r.k: r.v for r in state.read(first.schema).collect()}
    assert got["k1"] == 100 and got["k2"] == 2 and len(got) == 40


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    from quarry.streaming.batches import table_stream

    spark.range(10).repartition(3).write.parquet(str(tmp_path / "numbers.parquet"))
    seen = []
    query = (
        table_stream(spark, str(tmp_path), "numbers").writeStream
        .foreachBatch(lambda batch, number: seen.append(batch.count()))
        .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sum(seen) == 10
