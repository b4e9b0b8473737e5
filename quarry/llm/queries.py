"""The operators applied to landed tables, with production settings.

Each function takes ``(spark, data_dir)``, reads whole tables from
``data_dir`` and returns one result row per table row unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe, collocations, decontamination, embedding_links, graph_search, quality, secret_scan, sharding, simhash,
    token_alignment, toxicity, url_filter,
)
from quarry.sources.tables import read_table

SHARDS = 8
URL_RULES = [  # host, start of the path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def ranks_path() -> str:
    """The 50,000-token byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents on a ring of eight shards whose row counts differ by at most one.

    ``slot`` numbers a shard's rows from 0; ``grown_shard`` is null because
    adding a shard also moves a few rows between old ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.read_rules(spark, URL_RULES))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, one row per document and item."""
    documents = read_table(spark, data_dir, "documents")
    found = decontamination.find_contaminated(documents, read_table(spark, data_dir, "benchmark"))
    return found.drop("text_mark")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links at cosine 0.9 or more, group and survivor for every embedding."""
    return embedding_links.link_embeddings(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, shrunk by source and language."""
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.drop("text_mark")


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    model = toxicity.train_on_labels(documents, labels)
    return toxicity.tag_toxicity(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.spans",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and offsets per kind, and how many look live.

    A source counts as an owner and each of its languages as a repository.
    """
    names = F.array(*[F.lit(kind) for kind in secret_scan.KINDS])

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(
            findings, lambda f: F.concat_ws(":", names[f["kind"]], f["start"], f["end"])
        ), ",")

    def count(condition) -> Column:
        return F.size(F.filter("findings", condition)).cast("long")

    def of_kind(kind: int) -> Column:
        return count(lambda f: f["kind"] == kind).alias(f"n_{secret_scan.KINDS[kind]}")

    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[of_kind(kind) for kind in range(3)],
        F.sha2(listed(F.filter("findings", lambda f: f["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        count(lambda f: ~f["shared"]).alias("n_live"), count(lambda f: f["shared"]).alias("n_shared"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoded bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(documents, "text", ranks_path()).select("doc_id", "token_ids")
    return byte_bpe.decode_ids(encoded, "token_ids", ranks_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (three-word shingles, three bits)."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("text_mark")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every one whose id is divisible by 20."""
    return graph_search.nearest_by_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document line up, with a digest of their groups."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), ranks_path(), pieces, digest=True
    ).withColumnRenamed("groups", "groups_sha256")
