"""Table copy, delimited export and plan summary."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import subscriptions as subs
from quarry.plans.expected_sql import expected_sql
from quarry.sources.delimited import export_lines, write_export
from quarry.sources.sinks import current_version, publish, read_current

from .compare import assert_same_rows

# Subscription rows made up for the test.
SCHEMA = "subscription_id bigint, plan string, monthly_fee decimal(10,2), started_on date, active boolean"
ROWS = [
    (1, "basic", Decimal("9.99"), dt.date(2023, 1, 1), True),
    (2, ' pro, "annual" ', Decimal("120.00"), dt.date(2024, 2, 29), False),
    (3, "", Decimal("0.00"), dt.date(2023, 12, 31), True),
    (4, None, None, None, None),
]


@pytest.mark.parametrize("name", [
    "subscriptions_full_refresh", "subscriptions_plan_summary", "subscriptions_csv_export",
])
def test_matches_sql(spark, duck, sf_dir, name):
    got = getattr(subs, name)(spark, sf_dir)
    want = duck.execute(expected_sql(name)).df()
    assert_same_rows(got, want)


def test_copy_replaces_and_survives_failure(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="copy-"), "dest")
    full = spark.createDataFrame(ROWS, SCHEMA)
    _, n = subs.full_refresh(full, dest)
    assert n == 4
    back = read_current(spark, dest)
    assert back.schema.simpleString() == full.schema.simpleString()
    assert sorted(back.collect()) == sorted(full.collect())
    # A smaller load leaves no old rows.
    subs.full_refresh(full.where("subscription_id = 1"), dest)
    assert [r.subscription_id for r in read_current(spark, dest).collect()] == [1]
    # A failing source leaves the previous copy served.
    served = current_version(spark, dest)
    broken = full.withColumn("plan", F.raise_error(F.lit("source went away")).cast("string"))
    with pytest.raises(Exception):
        subs.full_refresh(broken, dest)
    assert current_version(spark, dest) == served
    # An empty source leaves an empty table with its columns.
    subs.full_refresh(full.where("false"), dest)
    empty = read_current(spark, dest)
    assert empty.count() == 0 and empty.columns == full.columns


def test_export_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    lines = [r.line for r in export_lines(df).collect()]
    assert lines[0] == "subscription_id,plan,monthly_fee,started_on,active"
    assert '2," pro, ""annual"" ",120.00,2024-02-29,false' in lines
    assert '3,"",0.00,2023-12-31,true' in lines
    assert "4,\\N,\\N,\\N,\\N" in lines
    path = write_export(df, os.path.join(tempfile.mkdtemp(prefix="export-"), "out"))
    # The header is written once, ahead of all rows, so read the lines as
    # data and drop it.
    text_schema = ", ".join(f"{c.split()[0]} string" for c in SCHEMA.split(", "))
    raw = spark.read.csv(
        path, schema=text_schema, header=False, nullValue="\\N", quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).where("subscription_id <> 'subscription_id'")
    back = raw.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in SCHEMA.split(", ")])
    assert sorted(back.collect(), key=lambda r: r.subscription_id) == sorted(
        df.collect(), key=lambda r: r.subscription_id)


def test_empty_export_is_header_only(spark):
    df = spark.createDataFrame([], SCHEMA)
    path = write_export(df, os.path.join(tempfile.mkdtemp(prefix="export-"), "out"))
    text = [r.value for r in spark.read.text(path).collect()]
    assert text == ["subscription_id,plan,monthly_fee,started_on,active"]


def test_versions_are_never_deleted(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    publish(spark.range(3), dest)
    publish(spark.range(5), dest)
    assert len([p for p in os.listdir(dest) if p.startswith("v=")]) == 2
    assert read_current(spark, dest).count() == 5


def test_export_starts_with_its_header(spark, sf_dir):
    first = subs.subscriptions_csv_export(spark, sf_dir).first()
    assert first.line == "subscription_id,plan,monthly_fee,started_on,active"
