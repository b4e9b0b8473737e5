"""Frequent items from mergeable per-partition summaries.

Each task keeps a Misra-Gries summary of its rows: counts of its items,
reduced after every Arrow batch to the ``capacity`` largest, each lowered
by the next largest count, so a task holds at most ``capacity`` items plus
one batch.  That summary underestimates any item by at most
N_task / (capacity + 1), so after the per-item sums across tasks an
estimate is short by at most N / (capacity + 1) overall.  Only
``capacity`` rows per task are shuffled, whatever the number of distinct
items.  Counting inside a task uses pandas on Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame, column: str, n: int, relative_error: float = 0.0005
) -> DataFrame:
    """Top ``n`` values of ``column`` by estimated count: ``rank, item,
    est_count``.  Each estimate is below the true count by at most
    ``relative_error`` times the number of rows."""
    capacity = int(1 / relative_error) + 1

    def reduce(counts: pd.Series) -> pd.Series:
        # Keep the `capacity` largest counts, each lowered by the next one.
        if len(counts) <= capacity:
            return counts
        counts = counts.sort_values(ascending=False)
        floor = counts.iloc[capacity]
        counts = counts.iloc[:capacity] - floor
        return counts[counts > 0]

    def summarise(batches):
        counts = None
        for batch in batches:
            vc = batch[column].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            # Reducing after every batch bounds the memory of a task; merged
            # summaries keep the same error bound.
            counts = reduce(counts)
        if counts is None or counts.empty:
            return
        yield pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64")})

    partial = df.select(F.col(column)).mapInPandas(summarise, "item string, count long")
    totals = partial.groupBy("item").agg(F.sum("count").alias("est_count"))
    top = totals.orderBy(F.col("est_count").desc(), F.col("item")).limit(n)
    w = Window.orderBy(F.col("est_count").desc(), F.col("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "est_count")
