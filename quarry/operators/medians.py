"""Exact medians per key that don't gather a key's values in one task.

Equal values are counted first.  A key's counts are then split into ranges of
values about 0.07% wide: running totals over the ranges tell which one holds
the middle, and only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 1024


def _holds_middle(ordered) -> tuple[Column, Column]:
    """Whether a row of counts ``__n`` holds the lower and the upper middle value."""
    through = F.sum("__n").over(ordered) + F.col("__before")
    lower, upper = F.expr("(__all + 1) div 2"), F.expr("__all div 2 + 1")
    return (
        (through - F.col("__n") < lower) & (lower <= through),
        (through - F.col("__n") < upper) & (upper <= through),
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str, name: str = "median", copies: str | None = None
) -> DataFrame:
    """``keys`` and the median of ``value``, the mean of the middle two for an even count.

    ``value`` must hold positive numbers and ``keys`` no nulls.  A row counts
    ``copies`` times if that column is given.
    """
    keys = list(keys)
    size = F.sum(copies) if copies else F.count(F.lit(1))
    counts = rows.groupBy(*keys, F.col(value).alias("__value")).agg(size.alias("__n")).withColumn(
        "__range", F.floor(F.log2("__value") * RANGES_PER_DOUBLING)
    )
    ranges = counts.groupBy(*keys, "__range").agg(F.sum("__n").alias("__n")).withColumns({
        "__all": F.sum("__n").over(Window.partitionBy(*keys)), "__before": F.lit(0).cast("long"),
    })
    in_ranges = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low, high = _holds_middle(in_ranges)
    middle = ranges.withColumns({
        "__middle": low | high, "__before": F.sum("__n").over(in_ranges) - F.col("__n"),
    }).where("__middle").select(*keys, "__range", "__all", "__before")
    in_values = Window.partitionBy(*keys, "__range").orderBy("__value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    low, high = _holds_middle(in_values)
    placed = counts.join(middle, [*keys, "__range"]).withColumns({"__low": low, "__high": high})
    return placed.groupBy(*keys).agg(
        ((F.max(F.when(F.col("__low"), F.col("__value"))) + F.max(F.when(F.col("__high"), F.col("__value")))) / 2)
        .cast("double").alias(name)
    )
