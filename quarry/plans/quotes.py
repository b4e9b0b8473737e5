"""The quote collector: landed service responses -> typed quote records.

Responses are landed raw (one row per fetch, body or transport error) and
decoded here with declared JSON schemas inside the JVM.  Every job starts
from the decoded history: one row per distinct fetch with its status and,
for ``ok`` fetches, the five measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.quotes import MEASURES, decode_responses, normalise_symbol
from quarry.functions.text import double_text, url_path_segment
from quarry.operators.asof import asof_latest, previous_in_order
from quarry.operators.firsts import latest_by
from quarry.operators.pivots import share_of_total
from quarry.session import workspace
from quarry.sources.sinks import publish, publish_and_read
from quarry.sources.tables import read_table

QUOTE_BASE_URL = "https://quotes.example.test/v1/quote"
HISTORY_COLUMNS = ("fetch_id", "symbol", "fetched_at", "status", *MEASURES)
# Field names of a flat quote record, in the record's own order, for its text.
RECORD_TEXT_FIELDS = (
    ("price", "price"),
    ("dailyVariation", "daily_variation"),
    ("dividends", "dividends"),
    ("marketCap", "market_cap"),
    ("tradingVolume", "trading_volume"),
)


def decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response decoded, with its raw body."""
    return decode_responses(read_table(spark, data_dir, "quote_responses"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded row per fetch.  Fetches that landed twice are identical
    copies; they are merged after decoding, so no raw body is shuffled."""
    return decoded_responses(spark, data_dir).select(*HISTORY_COLUMNS).dropDuplicates(["fetch_id"])


def ok_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded fetches whose status is ok."""
    return history(spark, data_dir).where(F.col("status") == "ok")


def latest_per_symbol(hist: DataFrame) -> DataFrame:
    """The latest fetch of each symbol: greatest fetched_at, then fetch_id."""
    return latest_by(hist, ["symbol"], ["fetched_at", "fetch_id"])


def requested_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised requested symbols with their request counts; nulls ignored."""
    req = read_table(spark, data_dir, "symbol_requests")
    sym = normalise_symbol(F.col("symbol"))
    return (
        req.where(F.col("symbol").isNotNull())
        .groupBy(sym.alias("symbol"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# --- queries -----------------------------------------------------------------


def quote_history_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed response; write the typed history and put the
    undecodable bodies in a quarantine.  Returns the typed history."""
    malformed = F.col("status") == "malformed"
    decoded = publish_and_read(  # each body is decoded once; only undecodable ones are kept
        decoded_responses(spark, data_dir)
        .select(*HISTORY_COLUMNS, F.when(malformed, F.col("body")).alias("body"))
        .dropDuplicates(["fetch_id"]),
        workspace(spark, "quotes", "decoded"),
    )
    publish(
        decoded.where(malformed).select("fetch_id", "symbol", "fetched_at", "body"),
        workspace(spark, "quotes", "malformed_bodies"),
    )
    return publish_and_read(decoded.select(*HISTORY_COLUMNS), workspace(spark, "quotes", "history"))


def quote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector job: each requested symbol with its latest record."""
    latest = latest_per_symbol(history(spark, data_dir))
    asked = requested_symbols(spark, data_dir).select("symbol")
    snap = asked.join(latest, "symbol", "left").select(
        "symbol",
        "fetch_id",
        F.coalesce(F.col("status"), F.lit("not_found")).alias("status"),
        *MEASURES,
    )
    return publish_and_read(snap, workspace(spark, "quotes", "snapshot"))


def quote_lookup_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request answered with the latest fetch at or before its time."""
    req = read_table(spark, data_dir, "symbol_requests").select(
        "request_id", normalise_symbol(F.col("symbol")).alias("symbol"), "requested_at"
    )
    matched = asof_latest(
        req, history(spark, data_dir), "symbol", "requested_at", "fetched_at",
        ["fetch_id", "status", *MEASURES],
    )
    return matched.select(
        "request_id",
        "symbol",
        F.col("match.fetch_id").alias("fetch_id"),
        F.coalesce(F.col("match.status"), F.lit("not_found")).alias("status"),
        *[F.col(f"match.{m}").alias(m) for m in MEASURES],
    )


def distinct_quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ok records over all six fields.  Spark's grouping treats
    NaN as equal to NaN and -0.0 as 0.0."""
    ok = ok_history(spark, data_dir)
    return ok.groupBy("symbol", *MEASURES).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.min("fetch_id").alias("first_fetch_id")
    )


def record_text(df: DataFrame) -> DataFrame:
    """Add ``text``: the record rendered as one ``name=value`` line."""
    parts = [F.lit("FinancialData{symbol='"), F.coalesce(F.col("symbol"), F.lit("null")), F.lit("'")]
    for label, column in RECORD_TEXT_FIELDS:
        parts += [F.lit(f", {label}="), double_text(F.col(column))]
    parts.append(F.lit("}"))
    return df.withColumn("text", F.concat(*parts))


def quote_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ok record as one line of text with its six named fields."""
    return record_text(ok_history(spark, data_dir)).select("fetch_id", "text")


def quote_record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each ok record's text: portable across systems."""
    text = quote_record_text(spark, data_dir)
    return text.select("fetch_id", F.md5(F.encode("text", "UTF-8")).alias("fingerprint"))


def quote_request_urls(
    spark: SparkSession, data_dir: str, base: str = QUOTE_BASE_URL
) -> DataFrame:
    """The address to fetch for each distinct requested symbol."""
    req = read_table(spark, data_dir, "symbol_requests")
    sym = normalise_symbol(F.col("symbol"))
    symbols = req.select(sym.alias("symbol")).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "")
    ).distinct()
    return symbols.withColumn(
        "url", F.concat(F.lit(base.rstrip("/") + "/"), url_path_segment(F.col("symbol")))
    )


def quote_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and distinct symbols per status, with each status's share of fetches."""
    hist = history(spark, data_dir)
    counts = hist.groupBy("status").agg(
        F.count(F.lit(1)).alias("fetches"), F.countDistinct("symbol").alias("symbols")
    )
    return share_of_total(counts, "fetches")


def quote_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the ok fetches whose measures differ from the previous
    ok fetch (the first ok fetch always counts).  NaN equals NaN and 0.0
    equals -0.0, as in grouping."""
    ok = ok_history(spark, data_dir)
    with_prev = previous_in_order(ok, "symbol", ["fetched_at", "fetch_id"], list(MEASURES))
    same = F.lit(True)
    for m in MEASURES:
        a = F.col(m) + F.lit(0.0)
        b = F.col(f"previous.{m}") + F.lit(0.0)
        equal = (F.isnan(a) & F.isnan(b)) | a.eqNullSafe(b)
        same = same & equal
    changed = with_prev.where(F.col("previous").isNull() | ~same)
    return changed.select(
        "symbol", "fetch_id", "fetched_at",
        F.col("previous.fetch_id").alias("prev_fetch_id"),
        *MEASURES,
    )


def quote_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols whose latest fetch failed, or that were never fetched."""
    asked = requested_symbols(spark, data_dir)
    latest = latest_per_symbol(history(spark, data_dir)).select("symbol", "status")
    joined = asked.join(latest, "symbol", "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != "ok")).select(
        "symbol",
        F.coalesce(F.col("status"), F.lit("never_fetched")).alias("reason"),
        "requests",
    )


def quote_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day of fetch: the first, highest, lowest and last ok
    price, in fetch order (fetched_at, then fetch_id), and the ok fetches.

    First and last are ``min``/``max`` of (time, id, price) structs, so the
    whole rollup is one map-side-combinable aggregate.
    """
    ok = ok_history(spark, data_dir)
    order = F.struct("fetched_at", "fetch_id", "price")
    daily = ok.groupBy("symbol", F.to_date("fetched_at").alias("day")).agg(
        F.min(order).alias("__first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(order).alias("__last"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return daily.select(
        "symbol", "day", F.col("__first.price").alias("open"), "high", "low",
        F.col("__last.price").alias("close"), "fetches",
    )


def market_index(ok: DataFrame) -> DataFrame:
    """Total market value and a chained index level for every calendar day.

    ``ok`` holds decoded quotes; those without a positive market value are
    passed over.  A symbol keeps its last value on days without a fetch.  The
    level starts at 100 and follows only symbols that had a value the day
    before, so a symbol's first day doesn't move it.

    Only changes of value are added up per day, so carried values never
    become rows; the running sums see one row per calendar day.
    """
    latest = F.max(F.struct("fetched_at", "fetch_id", "market_cap"))["market_cap"]
    values = ok.where(F.col("market_cap") > 0).groupBy(
        "symbol", F.to_date("fetched_at").alias("day")
    ).agg(latest.alias("value"))
    before = F.lag("value").over(Window.partitionBy("symbol").orderBy("day"))
    changes = values.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("new_symbols"),
        F.sum(F.when(F.col("before").isNull(), F.col("value"))).alias("entered"),
        F.sum(F.col("value") - F.col("before")).alias("moved"),
    )
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    days = Window.orderBy("day")
    running = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = calendar.join(changes, "day", "left").na.fill(0).select(
        "day", "moved",
        F.sum("new_symbols").over(running).alias("symbols"),
        F.sum(F.col("entered") + F.col("moved")).over(running).alias("total_market_cap"),
    )
    growth = F.coalesce(F.log1p(F.col("moved") / F.lag("total_market_cap").over(days)), F.lit(0.0))
    return totals.withColumn("growth", growth).select(
        "day", "symbols", "total_market_cap",
        (100 * F.exp(F.sum("growth").over(running))).alias("index_level"),
    )


def daily_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily market index over all collected quotes."""
    return market_index(ok_history(spark, data_dir))
