"""Decoding landed track metadata documents.

A document looks like ``{"name": ..., "album": {"images": [{"url": ...},
...]}, ...}``.  Levels are read with declared schemas whose inner values are
strings, so an absent or oddly typed ``album`` or ``images`` reads as
missing instead of failing the whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.quotes import single_object

DOC_STATUSES = ("missing", "malformed", "ok")


def with_doc_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status``, ``name``, ``image_count`` and ``cover_url``.

    Each JSON level is parsed once, in its own projection, before the
    fields read it.
    """
    b = F.col(body)
    df = df.withColumn("__top", single_object(b, "name: string, album: string"))
    df = df.withColumn("__album", F.from_json(F.col("__top.album"), "images string"))
    df = df.withColumn(
        "__images", F.from_json(F.col("__album.images"), "array<string>")
    )
    is_object = F.col("__top").isNotNull()
    df = df.withColumn(
        "status", F.when(b.isNull(), "missing").when(~is_object, "malformed").otherwise("ok")
    )
    ok = F.col("status") == "ok"
    return df.withColumns({
        "name": F.when(ok, F.col("__top.name")),
        "image_count": F.when(ok, F.coalesce(F.size("__images"), F.lit(0))).otherwise(0).cast("int"),
        "cover_url": F.when(ok, F.from_json(F.get(F.col("__images"), 1), "url string")["url"]),
    }).drop("__top", "__album", "__images")
