"""Cross-tabulations and shares of a total.

Pivot columns are always given as a value list, so Spark does not run an
extra job to discover them, and each cell is a conditional aggregate in a
single hash aggregation (partial before the shuffle, final after).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def pivot_cells(
    column: str,
    values: Sequence,
    measure: str | None,
    agg: str = "sum",
    names: Sequence[str] | None = None,
) -> list[Column]:
    """One aggregate column per pivot value.

    ``count`` with no measure counts rows.  Cells with nothing to aggregate
    are null, as in Spark's own ``pivot`` (even for counts).
    """
    names = list(names) if names else [str(v) for v in values]
    fn = _AGGS[agg]
    cells = []
    for value, name in zip(values, names):
        hit = F.col(column) == F.lit(value)
        if agg == "count":
            target = F.lit(1) if measure is None else F.col(measure)
            cell = F.count(F.when(hit, target))
            cell = F.when(cell > 0, cell)
        else:
            cell = fn(F.when(hit, F.col(measure)))
        cells.append(cell.alias(name))
    return cells


def pivot_report(
    df: DataFrame,
    rows: Sequence[str | Column],
    column: str,
    values: Sequence,
    measure: str | None = None,
    agg: str = "sum",
    names: Sequence[str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Group by ``rows`` and spread ``measure`` over the values of ``column``.

    ``total`` names an extra column aggregating every row of the group,
    whatever its ``column`` value.
    """
    cells = pivot_cells(column, values, measure, agg, names)
    if total:
        if agg == "count":
            cells.append(F.count(F.lit(1) if measure is None else F.col(measure)).alias(total))
        else:
            cells.append(_AGGS[agg](F.col(measure)).alias(total))
    return df.groupBy(*rows).agg(*cells)


def share_of_total(
    df: DataFrame,
    value: str,
    name: str = "share",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``value / sum(value)`` over the frame (or over each ``within`` group).

    Meant for aggregated, report-sized frames: without ``within`` the window
    gathers the frame in one partition.  The share is null when the total is
    0 or null.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    grand = F.sum(F.col(value)).over(w)
    return df.withColumn(
        name, F.try_divide(F.col(value).cast("double"), grand.cast("double"))
    )
