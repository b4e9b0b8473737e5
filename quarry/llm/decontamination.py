"""Benchmark items hidden inside documents, by MinHash containment search.

Texts are compared as sets of word shingles.  An item is contained in a
document when a given share of its shingles occurs there, however long the
document is.  Items are partitioned by their number of shingles: an item of
``n`` shingles keeps as its MinHash sketch the ``m`` smallest shingle hashes,
where ``m`` is one more than the number of shingles a containing document may
lack.  A containing document must hold at least one of them, so documents are
searched only for sketch hashes, and none is missed.  Documents found that way
are then checked shingle by shingle.  An item shorter than a shingle is searched
among the documents' runs of as many words as it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.staging import stage, text_mark, without_rows

_BROADCAST_ROWS = 5_000_000  # hash tables up to this many rows fit every executor


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def with_words(rows: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """``keep`` and the column ``words``, worked out once per row.

    The words pass through a generator, which keeps the optimizer from
    copying their expression into every use.
    """
    return rows.select(*keep, F.explode(F.array(_words(F.col(text_col)))).alias("words"))


def shingles(size: int, make) -> Column:
    """``make`` applied to every run of ``size`` words; shorter texts form one run."""
    words, count = F.col("words"), F.size("words")
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(count - size, F.lit(0))),
        lambda i: make([F.get(words, i + k) for k in range(size)]),
    )
    return F.when(count > 0, runs).otherwise(F.slice(runs, 1, 0))


def _small(table: DataFrame) -> DataFrame:
    """Mark a staged table for broadcast when its counted size allows it."""
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def find_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8,
) -> DataFrame:
    """Return ``(id, text_mark, item, shared, shingles, containment)`` per contained item.

    Only pairs whose containment reaches ``threshold`` appear.  Items with
    fewer than ``shingle_words`` words form a single shingle, so an item of
    one word is contained in every document that has the word.  Texts without
    words contain and match nothing.  Repeated rows are reported once.

    Every different text is searched on its own: an item id with several
    texts gets a row for each one contained, and texts without an item id are
    reported with a null one.
    """
    def text_of(run: list[Column]) -> Column:
        return F.concat_ws(" ", *run)

    def hash_of(run: list[Column]) -> Column:
        return F.xxhash64(*run)

    worded = with_words(items, item_text_col, F.col(item_col).alias("item"))
    worded = worded.withColumn("key", F.xxhash64("words"))
    pieces = stage(
        worded.select("key", F.least(F.size("words"), F.lit(shingle_words)).alias("width"), F.explode(F.arrays_zip(
            shingles(shingle_words, text_of).alias("shingle"), shingles(shingle_words, hash_of).alias("hash")
        )).alias("s"))
        .select("key", "width", "s.shingle", "s.hash").distinct(),
        "item-shingles",
    )
    widths = sorted({shingle_words} | {row["width"] for row in pieces.select("width").distinct().collect()})

    def document_runs(make) -> Column:
        return F.concat(*[shingles(width, make) for width in widths])

    sizes = pieces.groupBy("key").agg(F.count("*").alias("shingles"))
    lacking = F.floor(F.lit(1 - threshold + 1e-9) * F.col("shingles"))
    ranked = pieces.join(sizes, "key").withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("hash"))
    )
    sketch = stage(ranked.where(F.col("rank") <= lacking + 1).select("hash").distinct(), "item-sketches")
    highest = sketch.select(F.max("hash")).first()[0]
    named = [F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark")]
    suspects = stage(
        with_words(docs, text_col, *named)
        .select("id", "mark", F.explode(document_runs(hash_of)).alias("hash"))
        .where(F.col("hash") <= F.lit(highest).cast("long"))
        .join(_small(sketch), "hash", "left_semi")
        .select("id", "mark").distinct(),
        "suspects",
    )
    wanted = suspects.select(F.col("id").alias("suspect"), F.col("mark").alias("suspect_mark"))
    texts = docs.select(F.col(text_col).alias("text"), *named)
    checked = texts.join(
        wanted, F.col("id").eqNullSafe(F.col("suspect")) & (F.col("mark") == F.col("suspect_mark")), "left_semi"
    )
    found = (
        with_words(checked, "text", F.col("id"), F.col("mark"))
        .select("id", "mark", F.explode(document_runs(text_of)).alias("shingle"))
        .join(_small(pieces).select("key", "shingle"), "shingle")
        .distinct()
        .groupBy("id", "mark", "key").agg(F.count("*").alias("shared"))
    )
    containment = F.col("shared") / F.col("shingles")
    listed = sizes.join(worded.select("item", "key").distinct(), "key")
    return found.join(listed, "key").where(containment >= threshold - 1e-9).select(
        F.col("id").alias(id_col), F.col("mark").alias("text_mark"), F.col("item").alias(item_col),
        "shared", "shingles", containment.alias("containment"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without those that contain a benchmark item; columns stay as they are."""
    found = find_contaminated(docs, items, id_col, text_col, **settings)
    return without_rows(docs, found.select(F.col(id_col).alias("id"), F.col("text_mark").alias("mark")), id_col, text_col)
