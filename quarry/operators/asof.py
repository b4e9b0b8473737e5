"""As-of lookups and previous-row-in-order per key, safe under skewed keys.

Both questions ("the latest right row at or before this left row" and
"the previous row of the same key") are usually answered with one window
partitioned by the key.  That sends every row of a key to one task, so a
key holding a third of the table would hold a third of the data in one
task.  Here the key is split by a time bucket instead:

1. inside each (key, bucket), a window over that bucket's rows answers
   every row that has an earlier row in its own bucket;
2. a per-(key, bucket) summary, reduced map-side to one row per bucket,
   carries the latest row of earlier buckets forward with a window over
   buckets only, which is small (one row per non-empty bucket);
3. a join on (key, bucket) combines the two.

Task size is then bounded by the rows of one key in one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"
_TAG = "__tag"


def time_bucket(c: Column, unit: str = "hour") -> Column:
    return F.date_trunc(unit, c)


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_fields: Sequence[str],
    name: str = "match",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Attach to each left row the right row with the same ``by`` whose
    ``right_time <= left_time``, choosing the greatest
    ``(right_time, *right_fields)``.

    The match is a struct column ``name`` with ``right_time`` and
    ``right_fields``; it is null when there is none or ``by`` is null.
    """
    fields = [right_time, *[f for f in right_fields if f != right_time]]
    right_rows = right.where(F.col(by).isNotNull()).select(
        F.col(by),
        F.col(right_time).alias("__t"),
        F.struct(*[F.col(f) for f in fields]).alias("__m"),
    ).withColumn(_B, time_bucket(F.col("__t"), bucket_unit))
    left_rows = left.withColumn("__t", F.col(left_time)).withColumn(
        _B, time_bucket(F.col("__t"), bucket_unit)
    )

    # 1. Within a bucket: running max over the bucket's rows in time order;
    #    right rows sort before left rows at the same instant (<= is inclusive).
    both = left_rows.withColumn(_TAG, F.lit(1)).unionByName(
        right_rows.withColumn(_TAG, F.lit(0)), allowMissingColumns=True
    )
    w_in = (
        Window.partitionBy(by, _B)
        .orderBy("__t", _TAG)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = both.withColumn("__in", F.max("__m").over(w_in)).where(F.col(_TAG) == 1)

    # 2. Across buckets: the best right row of all earlier buckets.
    per_bucket = right_rows.groupBy(by, _B).agg(F.max("__m").alias("__bm"))
    asked = left_rows.where(F.col(by).isNotNull()).select(by, _B).distinct()
    steps = asked.withColumn(_TAG, F.lit(0)).unionByName(
        per_bucket.withColumn(_TAG, F.lit(1)), allowMissingColumns=True
    )
    w_across = (
        Window.partitionBy(by)
        .orderBy(_B, _TAG)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = (
        steps.withColumn("__prior", F.max("__bm").over(w_across))
        .where(F.col(_TAG) == 0)
        .select(by, _B, "__prior")
    )

    # 3. Combine: the later of the in-bucket and earlier-bucket candidates.
    out = within.join(earlier, [by, _B], "left")
    out = out.withColumn(
        name,
        F.when(F.col(by).isNotNull(), F.greatest(F.col("__in"), F.col("__prior"))),
    )
    return out.select(*left.columns, name)


def previous_in_order(
    df: DataFrame,
    by: str,
    order_by: Sequence[str],
    fields: Sequence[str],
    name: str = "previous",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Attach the previous row of the same ``by`` in ``order_by`` order.

    ``order_by[0]`` must be a timestamp; it defines the buckets.  The result
    is a struct ``name`` of ``order_by`` and ``fields``, null for the first
    row of a key.  Rows should be unique in ``(by, *order_by)``.
    """
    keep = [*order_by, *[f for f in fields if f not in order_by]]
    rows = df.withColumn(_B, time_bucket(F.col(order_by[0]), bucket_unit)).withColumn(
        "__row", F.struct(*[F.col(f) for f in keep])
    )
    w_in = Window.partitionBy(by, _B).orderBy(*order_by)
    rows = rows.withColumn("__in", F.lag("__row").over(w_in))

    last = rows.groupBy(by, _B).agg(F.max("__row").alias("__last"))
    w_across = Window.partitionBy(by).orderBy(_B)
    last = last.withColumn("__prior", F.lag("__last").over(w_across)).select(by, _B, "__prior")

    out = rows.join(last, [by, _B], "left")
    out = out.withColumn(name, F.coalesce(F.col("__in"), F.col("__prior")))
    return out.select(*df.columns, name)
