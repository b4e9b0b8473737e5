"""First or latest row per key, as a map-side-combinable aggregate.

A ``row_number`` window would shuffle and sort every row of a key in one
task, which breaks down when one key holds a large share of the table.
Taking ``min``/``max`` of a struct whose leading fields are the ordering
columns gives the same row, and the partial aggregate before the shuffle
collapses each key to one row per map task, so a hot key costs no more
than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _key_columns(keys: Sequence[str | Column]) -> list[Column]:
    out = []
    for i, k in enumerate(keys):
        c = F.col(k) if isinstance(k, str) else k
        out.append(c.alias(f"__key{i}"))
    return out


def first_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` tuple.

    Null ordering values sort last.  Remaining ties are broken by the other
    columns, so the result does not depend on input order or partitioning.
    Keys may be expressions (for example ``lower(tax_type)``); nulls in a key
    match each other.  All columns come back unchanged, in input order.
    """
    columns = df.columns
    rest = [c for c in columns if c not in order_by]
    ordering = []
    for c in order_by:
        ordering += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c)]
    row = F.struct(*ordering, *[F.col(c) for c in rest])
    picked = df.groupBy(*_key_columns(keys)).agg(F.min(row).alias(_ROW))
    return picked.select(*[F.col(f"{_ROW}.{c}").alias(c) for c in columns])


def latest_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Nulls rank below every value, so a null ordering value loses.  Ties are
    broken by the remaining columns (greatest wins).
    """
    columns = df.columns
    rest = [c for c in columns if c not in order_by]
    row = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    picked = df.groupBy(*_key_columns(keys)).agg(F.max(row).alias(_ROW))
    return picked.select(*[F.col(f"{_ROW}.{c}").alias(c) for c in columns])
