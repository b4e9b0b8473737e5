"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits) + 0.0
    if hasattr(v, "item") and not hasattr(v, "tolist") or hasattr(v, "dtype") and getattr(v, "ndim", 1) == 0:
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    return v


def rows_of(pdf: pd.DataFrame, columns, digits):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 6):
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns, digits)
    want = rows_of(duck_pdf, columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
