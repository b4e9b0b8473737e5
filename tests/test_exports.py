"""Pasted tab-separated exports: parsing rules and the report built on them."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import tax_exports
from quarry.sources.exports import HEADER_LINE, classify_lines


# Export lines made up for the test, one per rule.
LINES = [
    (HEADER_LINE, "skipped", None),
    ("", "skipped", None),
    (HEADER_LINE + "\r", "skipped", None),
    ("7\tVAT\tF\t2023-01-02\t10\t12.5\r", "parsed", None),
    ("\t vat \t\t\t11\t", "parsed", None),
    ("7\tVAT\tF\t2023-01-02\t10", "rejected", "field_count"),
    ("x7\tVAT\tF\t2023-01-02\t10\t1", "rejected", "bad_client_id"),
    ("7\tVAT\tF\t02.01.2023\t10\t1", "rejected", "bad_date"),
    ("7\tVAT\tF\t2023-02-30\t10\t1", "rejected", "bad_date"),
    ("7\tVAT\tF\t2023-01-02\t\t1", "rejected", "bad_row_seq"),
    ("7\tVAT\tF\t2023-01-02\t10\t1,50", "rejected", "bad_amount"),
    ("7\tVAT\tF\t2023-01-02\t10\t#N/A", "rejected", "bad_amount"),
    ("7\tVAT\tF\t2023-01-02\t10\t1.505", "rejected", "bad_amount"),
    ("   ", "rejected", "field_count"),
]


def test_line_rules(spark):
    rows = [(1, dt.datetime(2024, 1, 1), i, line) for i, (line, _, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_id bigint, landed_at timestamp, line_no int, line string")
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for i, (line, kind, reason) in enumerate(LINES):
        assert (got[i].kind, got[i].reason) == (kind, reason), repr(line)
    assert got[3].amount_cents == 1250 and got[3].payment_date == dt.date(2023, 1, 2)
    assert got[4].tax_type == " vat " and got[4].client_id is None and got[4].amount_cents is None


def test_lines_add_up(spark, sf_dir):
    classified = tax_exports.classified(spark, sf_dir)
    total = tax_exports.export_lines(spark, sf_dir).count()
    counts = {r.kind: r["count"] for r in classified.groupBy("kind").count().collect()}
    assert sum(counts.values()) == total


def test_long_amounts_and_double_carriage_returns_are_rejected(spark):
    lines = ["7\tVAT\tF\t2023-01-02\t10\t" + "9" * 35, "7\tVAT\tF\t2023-01-02\t10\t1.00\r\r"]  # made up for the test
    rows = [(1, dt.datetime(2024, 1, 1), i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id bigint, landed_at timestamp, line_no int, line string")
    assert [r.reason for r in classify_lines(df).orderBy("line_no").collect()] == ["bad_amount", "bad_amount"]
