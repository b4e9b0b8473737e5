"""Tax report jobs against plain SQL over the same tables, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.firsts import first_by
from quarry.plans import tax

SQL_CHECKED = [
    "payments_in_period", "tax_period_dedup", "payments_dedup_first",
    "tax_report", "tax_pivot_counts", "tax_type_shares", "monthly_tax_pivot",
    "tax_report_all_years", "dedup_audit", "top_clients_by_amount",
    "late_landing_report", "payments_validation", "tax_client_year_totals",
    "lapsed_tax_clients",
]


def small_payments(spark):
    # Payment rows made up for the test.
    rows = [
        (1, "VAT", "F", dt.date(2022, 12, 31), 1, 900),
        (1, "VAT", "F", dt.date(2023, 1, 1), 2, 100),
        (1, "vat", "O", dt.date(2023, 3, 1), 3, 700),
        (1, "INCOME", "O", dt.date(2023, 6, 15), 4, 200),
        (2, "VAT", "O", dt.date(2023, 12, 31), 5, 300),
        (2, "INCOME", "F", dt.date(2024, 1, 1), 6, 800),
        (None, "INCOME", "O", dt.date(2023, 7, 1), 7, 400),
        (None, "INCOME", "F", dt.date(2023, 7, 2), 8, 500),
        (3, "VAT", "F", None, 9, 600),
    ]
    landed = dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(*r, landed) for r in rows],
        "client_id bigint, tax_type string, status string, payment_date date, "
        "row_seq bigint, amount_cents bigint, landed_at timestamp_ntz",
    )


def test_dedup_ignores_input_order_and_repeats(spark):
    df = small_payments(spark)
    doubled = df.unionByName(df).repartition(7)
    a = first_by(df, tax.dedup_keys(), ["row_seq", "landed_at"]).collect()
    b = first_by(doubled, tax.dedup_keys(), ["row_seq", "landed_at"]).collect()
    assert sorted(a, key=lambda r: r.row_seq) == sorted(b, key=lambda r: r.row_seq)


def test_share_is_null_for_zero_total(spark):
    df = spark.createDataFrame([("a", 5), ("b", -5)], "k string, v bigint")
    from quarry.operators.pivots import share_of_total

    assert [r.share for r in share_of_total(df, "v").collect()] == [None, None]


def test_period_filter_reaches_scan(spark, sf_dir):
    plan = tax.payments_in_period(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in plan


def test_audit_law(spark, sf_dir):
    in_period = tax.payments_in_period(spark, sf_dir).count()
    kept = tax.period_dedup(spark, sf_dir).count()
    assert in_period == kept + tax.dedup_audit(spark, sf_dir).count()


def test_approx_distinct_within_five_percent(spark, sf_dir):
    est = tax.approx_distinct_clients(spark, sf_dir)
    df = tax.payments(spark, sf_dir).where("payment_date is not null and tax_type is not null")
    exact = df.groupBy(
        F.year("payment_date").alias("year"), tax.normalised_type().alias("tax_type")
    ).agg(F.countDistinct("client_id").alias("n"))
    for r in est.join(exact, ["year", "tax_type"]).collect():
        assert abs(r.est_clients - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r.tax_type: r for r in tax.approx_amount_quantiles(spark, sf_dir).collect()}
    df = tax.payments(spark, sf_dir).where("tax_type is not null and amount_cents is not null")
    pdf = df.select(tax.normalised_type().alias("t"), "amount_cents").toPandas()
    for t, grp in pdf.groupby("t"):
        values = sorted(grp.amount_cents)
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[t], field)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = -(-q * n // 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
