"""Alerts whenever a price has moved far since the last alert, in parallel.

Each alert depends on the one before it, which would tie a key's whole history
to one task.  So a long history is cut into pieces of time.  Within a piece only
the starting reference comes from outside: the first alert it leads to is always
a new high or low of the piece, and what follows depends on that price alone.
Each piece reports where every such high or low would leave the reference, one
short pass per key chains the pieces, and each piece then lists its alerts from
its known start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

PIECE_ROWS = 100_000  # and those of one hour more at most
_FIRST_LOOK = 64


def next_move(prices: np.ndarray, start: int, reference: float, threshold: float) -> int:
    """First position from ``start`` whose price is beyond ``threshold``, or the length."""
    width = _FIRST_LOOK
    while start < len(prices):
        far = np.abs(prices[start:start + width] / reference - 1) > threshold
        if far.any():
            return start + int(far.argmax())
        start, width = start + width, 2 * width
    return len(prices)


def turning_points(prices: np.ndarray, threshold: float) -> tuple[np.ndarray, list[float]]:
    """New highs and lows, and the reference left at the end if the price there became it."""
    high, low = np.maximum.accumulate(prices), np.minimum.accumulate(prices)
    new = np.r_[True, (prices[1:] > high[:-1]) | (prices[1:] < low[:-1])]
    left: dict[int, float] = {}
    for start in np.flatnonzero(new)[::-1]:
        path = [int(start)]
        while path[-1] not in left:
            after = next_move(prices, path[-1] + 1, prices[path[-1]], threshold)
            if after == len(prices):
                left[path[-1]] = float(prices[path[-1]])
            else:
                path.append(after)
        left.update(dict.fromkeys(path, left[path[-1]]))
    return prices[new], [left[int(i)] for i in np.flatnonzero(new)]


def in_pieces(fetches: DataFrame, rows: int) -> DataFrame:
    """``fetches`` with a ``piece`` number that grows with time, whole hours of about ``rows`` rows."""
    hourly = fetches.withColumn("hour", F.date_trunc("hour", "fetched_at"))
    so_far = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = hourly.groupBy("symbol", "hour").agg(F.count(F.lit(1)).alias("n")).select(
        "symbol", "hour", F.floor((F.sum("n").over(so_far) - F.col("n")) / rows).alias("piece")
    )
    return hourly.join(hours, ["symbol", "hour"]).drop("hour")


def price_moves(
    fetches: DataFrame, references: DataFrame, threshold: float, piece_rows: int = PIECE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Alerts of new fetches, and each symbol's reference after them.

    ``fetches`` has ``symbol, fetched_at, fetch_id, price``, positive prices
    and no repeats; ``references`` has a ``symbol``'s ``reference`` so far.  A
    symbol without one starts from its first price.  Alerts carry the
    ``reference_price`` they were measured against and the ``change``.
    """
    checkpoint_dir(fetches.sparkSession)
    order = ["fetched_at", "fetch_id"]
    placed = in_pieces(fetches, piece_rows)

    def summarise(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        points, left = turning_points(rows.sort_values(order)["price"].to_numpy(), threshold)
        return pd.DataFrame({"symbol": [key[0]], "piece": [key[1]], "points": [points], "left": [left]})

    def chain(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece")
        reference, starts, ends = pieces["reference"].iloc[0], [], []
        for points, left in zip(pieces["points"], pieces["left"]):
            starts.append(reference)
            first = 0 if pd.isna(reference) else next_move(np.asarray(points), 0, reference, threshold)
            reference = left[first] if first < len(points) else reference
            ends.append(reference)
        return pd.DataFrame({"symbol": key[0], "piece": pieces["piece"], "start": starts, "reference": ends})

    def list_alerts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        prices, reference = rows["price"].to_numpy(), rows["start"].iloc[0]
        at, found, against = 0, [], []
        if pd.isna(reference):
            at, reference = 1, prices[0]
        while (at := next_move(prices, at, reference, threshold)) < len(prices):
            found.append(at)
            against.append(reference)
            reference = prices[at]
            at += 1
        alerts = rows.iloc[found][["fetch_id", "symbol", "fetched_at", "price"]]
        return alerts.assign(reference_price=against, change=alerts["price"] / np.array(against, dtype=float) - 1)

    summaries = placed.groupBy("symbol", "piece").applyInPandas(
        summarise, "symbol string, piece long, points array<double>, left array<double>"
    )
    chained = summaries.join(references.select("symbol", "reference"), "symbol", "left").groupBy("symbol").applyInPandas(
        chain, "symbol string, piece long, start double, reference double"
    ).checkpoint()
    alerts = placed.join(chained.select("symbol", "piece", "start"), ["symbol", "piece"]).groupBy(
        "symbol", "piece"
    ).applyInPandas(
        list_alerts,
        "fetch_id long, symbol string, fetched_at timestamp_ntz, reference_price double, price double, change double",
    )
    return alerts, chained.groupBy("symbol").agg(F.max_by("reference", "piece").alias("reference"))
