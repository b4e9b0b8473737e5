"""From landed documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows the stage
before it kept; its result is written and read back before the next one runs.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, quality, secret_scan, simhash
from quarry.llm.queries import ranks_path
from quarry.llm.staging import small_batches, stage
from quarry.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a quality score under 0.5."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite credentials that look live; every document stays."""
    return secret_scan.mask_live_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same bytes.

    The ids are written before they are decoded, so a task never keeps an
    encoder's and a decoder's Python worker in memory at once.  The texts are
    compared by their SHA-256, so that the decoder isn't handed them as well.
    """
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    texts = docs.select("doc_id", "text", digest.alias("digest"))
    with small_batches(spark):
        encoded = stage(byte_bpe.encode_texts(texts, "text", ranks_path()).drop("text"), "pipeline-ids")
    return byte_bpe.decode_ids(encoded, "token_ids", ranks_path()).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    with small_batches(spark):
        for name, apply in STAGES:
            docs = stage(apply(spark, docs, data_dir), f"pipeline-{name}")
    return docs
