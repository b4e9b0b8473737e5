"""Risk figures per symbol from the collected quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.quotes import market_index, ok_history
from quarry.session import workspace
from quarry.sources.sinks import publish_and_read

FLAT = 1e-9  # index returns that differ by no more than this give no slope


def risk_figures(quotes: DataFrame) -> DataFrame:
    """Return, volatility, worst fall and market sensitivity of each symbol.

    ``quotes`` holds ``symbol, fetched_at, fetch_id, price, market_cap``.  A
    day's last price is its close, so every window sees one row per day.
    Returns run from one close to the next, however many days lie between;
    ``beta`` is their slope on the market index between the same days.
    """
    last = F.max(F.struct("fetched_at", "fetch_id", "price"))["price"]
    closes = quotes.where((F.col("price") > 0) & (F.col("market_cap") > 0)).groupBy(
        "symbol", F.to_date("fetched_at").alias("day")
    ).agg(last.alias("close"))
    levels = market_index(quotes).select("day", "index_level")
    days = Window.partitionBy("symbol").orderBy("day")
    highest = F.max("close").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = closes.join(levels, "day").select(
        "symbol", "day", "close", (1 - F.col("close") / highest).alias("fall"),
        (F.col("close") / F.lag("close").over(days) - 1).alias("move"),
        (F.col("index_level") / F.lag("index_level").over(days) - 1).alias("market"),
    )
    sloped = (F.count("move") >= 2) & (F.max("market") - F.min("market") > FLAT)
    return moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.stddev_samp("move").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        F.when(sloped, F.regr_slope("move", "market")).alias("beta"),
    )


def symbol_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk figures over all collected quotes; each response is decoded once."""
    quotes = publish_and_read(
        ok_history(spark, data_dir).select("symbol", "fetched_at", "fetch_id", "price", "market_cap"),
        workspace(spark, "quotes", "valued"),
    )
    return risk_figures(quotes)
