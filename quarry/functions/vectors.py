"""Vector arithmetic on ``array<double>`` columns, as native expressions.

Widths are known when a plan is built (the number of components), so the
sums are unrolled into plain arithmetic that whole-stage code generation
compiles, instead of higher-order functions or a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column, width: int) -> Column:
    """Squared Euclidean distance between two arrays of ``width`` doubles."""
    total = None
    for i in range(width):
        d = F.get(a, i) - F.get(b, i)
        total = d * d if total is None else total + d * d
    return total


def distance(a: Column, b: Column, width: int) -> Column:
    return F.sqrt(squared_distance(a, b, width))


def squared_distance_to(a: Column, point: Sequence[float]) -> Column:
    """Squared distance from each row's array to a fixed point."""
    total = None
    for i, p in enumerate(point):
        d = F.get(a, i) - F.lit(float(p))
        total = d * d if total is None else total + d * d
    return total


def nearest_of(a: Column, points: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, index)`` of the nearest fixed point; ties go to the
    lower index because the struct compares ``d2`` first, then ``index``.

    The points form one constant array and the distances are computed with
    higher-order functions, so the expression stays small for any number
    of points (an unrolled form for 50 centres outgrows the JVM's limit on
    generated method size).
    """
    table = F.array(*[F.array(*[F.lit(float(x)) for x in p]) for p in points])
    distances = F.transform(
        table,
        lambda c, i: F.struct(
            F.aggregate(
                F.zip_with(a, c, lambda x, y: (x - y) * (x - y)),
                F.lit(0.0),
                lambda acc, v: acc + v,
            ).alias("d2"),
            i.alias("index"),
        ),
    )
    return F.array_min(distances)


def dot_rows(x: Sequence[Column], weights: Sequence[Sequence[float]]) -> Column:
    """``array(x . w_0, x . w_1, ...)`` for fixed weight vectors."""
    out = []
    for w in weights:
        total = None
        for xi, wi in zip(x, w):
            term = xi * F.lit(float(wi))
            total = term if total is None else total + term
        out.append(total)
    return F.array(*out)
