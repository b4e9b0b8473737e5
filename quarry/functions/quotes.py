"""Decoding landed quote responses into flat, typed records with a status.

A response body looks like
``{"quote": {"regularMarketPrice": 1.5, "regularMarketChangePercent": -0.2,
"dividendsInfo": {"dividendsPerShare": {"raw": 0.7}}, "marketCap": {"raw": 2e9},
"regularMarketVolume": {"raw": 1000}, ...}}``.

Each level is read with ``from_json`` and a declared schema whose leaves are
strings, so a number written as ``12.5`` or ``"12.5"`` reads alike and
anything else (``"n/a"``, ``true``) can be told apart from an absent value.
Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flat field name -> path of the number inside the quote object.
QUOTE_PATHS = {
    "price": ("regularMarketPrice",),
    "daily_variation": ("regularMarketChangePercent",),
    "dividends": ("dividendsInfo", "dividendsPerShare", "raw"),
    "market_cap": ("marketCap", "raw"),
    "trading_volume": ("regularMarketVolume", "raw"),
}
MEASURES = tuple(QUOTE_PATHS)
# Wrapper objects whose absence makes a quote incomplete.
REQUIRED_WRAPPERS = (
    ("dividendsInfo",),
    ("dividendsInfo", "dividendsPerShare"),
    ("marketCap",),
    ("regularMarketVolume",),
)
STATUSES = ("fetch_error", "not_found", "malformed", "incomplete", "ok")
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _object(text: Column, fields: list[str]) -> Column:
    schema = ", ".join(f"`{f}` string" for f in fields)
    return F.from_json(text, schema)


def single_object(text: Column, fields: str) -> Column:
    """The one JSON object ``text`` consists of, or null when it is anything else.

    Read as a list in which a marked entry follows it, so text after the
    object, a second object or single quotes do not pass for an object: the
    list then ends before the mark or has another entry in front of it.
    """
    entries = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"__end":"1"}]')), f"array<struct<{fields}, __end: string>>",
        {"allowSingleQuotes": "false"},
    )
    whole = (F.size(entries) == 2) & (F.get(entries, 1)["__end"] == "1")
    return F.when(whole, F.get(entries, 0))


def parse_levels(df: DataFrame, body: str = "body") -> DataFrame:
    """Add one parsed column per JSON level (``__top``, ``__q``, ``__di``,
    ``__dps``, ``__mc``, ``__vol``).

    Each level is its own projection over the previous one, so every body is
    parsed once per level; the status and the five measures then only read
    these columns.
    """
    df = df.withColumn("__top", single_object(F.col(body), "quote: string"))
    df = df.withColumn("__q", _object(F.col("__top.quote"), [
        "regularMarketPrice", "regularMarketChangePercent",
        "dividendsInfo", "marketCap", "regularMarketVolume",
    ]))
    df = df.withColumns({
        "__di": _object(F.col("__q.dividendsInfo"), ["dividendsPerShare"]),
        "__mc": _object(F.col("__q.marketCap"), ["raw"]),
        "__vol": _object(F.col("__q.regularMarketVolume"), ["raw"]),
    })
    return df.withColumn("__dps", _object(F.col("__di.dividendsPerShare"), ["raw"]))


PARSED_COLUMNS = ("__top", "__q", "__di", "__dps", "__mc", "__vol")


def status_and_measures(body: Column, error: Column) -> dict[str, Column]:
    """Status and the five measures, over the columns of :func:`parse_levels`."""
    is_object = F.col("__top").isNotNull()
    leaves = {
        "price": F.col("__q.regularMarketPrice"),
        "daily_variation": F.col("__q.regularMarketChangePercent"),
        "dividends": F.col("__dps.raw"),
        "market_cap": F.col("__mc.raw"),
        "trading_volume": F.col("__vol.raw"),
    }
    wrappers = [
        F.col("__q.dividendsInfo"), F.col("__di.dividendsPerShare"),
        F.col("__q.marketCap"), F.col("__q.regularMarketVolume"),
    ]
    bad_number = F.lit(False)
    for leaf in leaves.values():
        bad_number = bad_number | (leaf.isNotNull() & ~leaf.rlike(DECIMAL_TEXT))
    missing_wrapper = F.lit(False)
    for node in wrappers:
        missing_wrapper = missing_wrapper | node.isNull()
    status = (
        F.when(error.isNotNull(), "fetch_error")
        .when(body.isNull(), "not_found")
        .when(~is_object | bad_number, "malformed")
        .when(F.col("__top.quote").isNull(), "not_found")
        .when(missing_wrapper, "incomplete")
        .otherwise("ok")
    )
    out = {"status": status}
    for name, leaf in leaves.items():
        value = F.coalesce(leaf.cast("double"), F.lit(0.0))
        out[name] = F.when(F.col("status") == "ok", value).cast("double")
    return out


def with_status(df: DataFrame, body: str = "body", error: str = "error") -> DataFrame:
    """Add ``status`` and the five measures to rows holding a response."""
    cols = status_and_measures(F.col(body), F.col(error))
    parsed = parse_levels(df, body).withColumn("status", cols["status"])
    return parsed.withColumns({m: cols[m] for m in MEASURES}).drop(*PARSED_COLUMNS)


def normalise_symbol(c: Column) -> Column:
    """Symbols compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def decode_responses(responses: DataFrame) -> DataFrame:
    """One flat record per landed response row (no dedup here).

    Adds ``status`` and the five measures; keeps ``fetch_id``, the normalised
    ``symbol``, ``fetched_at`` and the raw ``body``.
    """
    rows = responses.select(
        "fetch_id", normalise_symbol(F.col("symbol")).alias("symbol"),
        "fetched_at", "body", "error",
    )
    return with_status(rows).select(
        "fetch_id", "symbol", "fetched_at", "body", "status", *MEASURES
    )
