"""The yearly tax report and the jobs around it.

The report extracts one period of payments, keeps the first payment per
client and tax type (compared without case), and pivots the amounts by
status with each tax type's share of the grand total.

Plan shape: Parquet scan with the period as pushed filters -> partial
aggregate that keeps the first row per key -> shuffle on the key -> final
aggregate -> small pivot aggregate.  No step gathers a key's rows in one
task, so one client holding a large share of the rows costs nothing extra.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.firsts import first_by
from quarry.operators.periods import as_date, between_dates, period_condition
from quarry.operators.pivots import pivot_cells, pivot_report, share_of_total
from quarry.session import workspace
from quarry.sources.sinks import publish, publish_and_read
from quarry.sources.tables import read_table

PERIOD_START = "2023-01-01"
PERIOD_END = "2023-12-31"
# Payment statuses spread over the report's columns, and their column names.
STATUSES = ("F", "O", "P")
STATUS_CENTS = ("f_cents", "o_cents", "p_cents")
PAYMENT_COLUMNS = (
    "client_id", "tax_type", "status", "payment_date", "row_seq", "amount_cents", "landed_at",
)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed tax payment extract."""
    return read_table(spark, data_dir, "tax_payments")


def dedup_keys():
    """Client and tax type; the type compares without case, spaces kept."""
    return [F.col("client_id"), F.lower(F.col("tax_type"))]


def keep_first_payments(df: DataFrame, order_by=("row_seq", "landed_at"), extra_keys=()) -> DataFrame:
    """First payment per (client, lower-cased tax type): smallest row_seq,
    then earliest landed_at.  Null keys match each other."""
    return first_by(df, [*extra_keys, *dedup_keys()], list(order_by))


def report_from_kept(kept: DataFrame, by=("tax_type",)) -> DataFrame:
    """Pivot kept payments: count, cents per status, total and share.

    With extra leading ``by`` columns (such as ``year``), shares are taken
    within each value of the leading columns.
    """
    by = list(by)
    report = kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("payments"),
        *pivot_cells("status", STATUSES, "amount_cents", "sum", STATUS_CENTS),
        F.sum("amount_cents").alias("total_cents"),
    )
    return share_of_total(report, "total_cents", within=by[:-1])


# --- queries -----------------------------------------------------------------


def payments_in_period(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Payments whose date lies in the closed period; columns unchanged."""
    return between_dates(payments(spark, data_dir), "payment_date", start, end)


def period_dedup(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """In-period payments, then the first payment per client and tax type."""
    return keep_first_payments(payments_in_period(spark, data_dir, start, end))


def tax_period_dedup(
    spark: SparkSession,
    data_dir: str,
    start=PERIOD_START,
    end=PERIOD_END,
    view: str = "tax_period_dedup",
) -> DataFrame:
    """The cleaned report table, written once and registered as ``view``."""
    cleaned = period_dedup(spark, data_dir, start, end)
    return publish_and_read(cleaned, workspace(spark, "tax", "period_dedup"), view)


def payments_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First payment per client and tax type over the whole extract."""
    return keep_first_payments(payments(spark, data_dir))


def tax_report(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """The report job: register the cleaned table, then write the report."""
    cleaned = tax_period_dedup(spark, data_dir, start, end)
    report = report_from_kept(cleaned).select(
        "tax_type", "payments", *STATUS_CENTS, "total_cents", "share"
    )
    return publish_and_read(report, workspace(spark, "tax", "report"))


def tax_pivot_counts(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Kept rows counted by tax type and status; empty cells are null."""
    kept = period_dedup(spark, data_dir, start, end)
    return pivot_report(
        kept, ["tax_type"], "status", STATUSES, None, "count", ["f", "o", "p"], total="total"
    )


def tax_type_shares(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Each tax type's total cents and share: the data behind the pie."""
    kept = period_dedup(spark, data_dir, start, end)
    totals = kept.groupBy("tax_type").agg(F.sum("amount_cents").alias("total_cents"))
    return share_of_total(totals, "total_cents")


def monthly_tax_pivot(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Monthly cents per status of the kept rows."""
    kept = period_dedup(spark, data_dir, start, end).withColumn(
        "month", F.month("payment_date")
    )
    return pivot_report(
        kept, ["month", "tax_type"], "status", STATUSES, "amount_cents", "sum",
        STATUS_CENTS, total="total_cents",
    )


def tax_report_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for every calendar year at once, each year its own period.

    The year joins the dedup key, so each year keeps its own first rows, in
    one pass over the table.
    """
    dated = payments(spark, data_dir).where(F.col("payment_date").isNotNull())
    dated = dated.withColumn("year", F.year("payment_date"))
    kept = keep_first_payments(dated, extra_keys=[F.col("year")])
    return report_from_kept(kept, by=("year", "tax_type")).select(
        "year", "tax_type", "payments", *STATUS_CENTS, "total_cents", "share"
    )


def dedup_audit(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Every in-period row the dedup removed, with the row kept in its place.

    Rows are first counted by content (a partial aggregate, so exact repeats
    travel once), then joined with the kept row of their key on a null-safe
    key.  A content group that contains the kept row yields one copy fewer.
    """
    in_period = payments_in_period(spark, data_dir, start, end)
    kept = keep_first_payments(in_period).select(
        F.col("client_id").alias("k_client"),
        F.lower("tax_type").alias("k_type"),
        *[F.col(c).alias(f"k_{c}") for c in PAYMENT_COLUMNS],
    )
    grouped = in_period.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    joined = grouped.join(
        kept,
        F.col("client_id").eqNullSafe(F.col("k_client"))
        & F.lower("tax_type").eqNullSafe(F.col("k_type")),
    )
    is_kept = F.lit(True)
    for c in PAYMENT_COLUMNS:
        is_kept = is_kept & F.col(c).eqNullSafe(F.col(f"k_{c}"))
    same = F.lit(True)
    for c in PAYMENT_COLUMNS:
        if c != "landed_at":
            same = same & F.col(c).eqNullSafe(F.col(f"k_{c}"))
    removed = joined.withColumn(
        "removed", F.col("copies") - F.when(is_kept, 1).otherwise(0)
    ).where(F.col("removed") > 0)
    return removed.select(
        "row_seq", "client_id", "tax_type", "landed_at",
        F.col("k_row_seq").alias("kept_row_seq"),
        same.alias("same_content"),
        F.explode(F.sequence(F.lit(1), F.col("removed").cast("int"))).alias("_copy"),
    ).drop("_copy")


def top_clients_by_amount(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END, n: int = 10
) -> DataFrame:
    """The ``n`` clients with the largest kept totals per tax type.

    The rank filter sits straight on the window, so Spark keeps only the top
    ``n`` per tax type in each task before the shuffle (a group limit).
    """
    kept = period_dedup(spark, data_dir, start, end).where(F.col("client_id").isNotNull())
    totals = kept.groupBy("tax_type", "client_id").agg(F.sum("amount_cents").alias("total_cents"))
    w = Window.partitionBy("tax_type").orderBy(
        F.col("total_cents").desc_nulls_last(), F.col("client_id").asc()
    )
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("tax_type", "rank", "client_id", "total_cents")


def normalised_type():
    """Tax type for the statistics: trimmed and upper-cased."""
    return F.upper(F.trim(F.col("tax_type")))


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per year and tax type."""
    df = payments(spark, data_dir).where(
        F.col("payment_date").isNotNull() & F.col("tax_type").isNotNull()
    )
    return df.groupBy(
        F.year("payment_date").alias("year"), normalised_type().alias("tax_type")
    ).agg(F.approx_count_distinct("client_id", relative_sd).alias("est_clients"))


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile amount per tax type, from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    df = payments(spark, data_dir).where(
        F.col("tax_type").isNotNull() & F.col("amount_cents").isNotNull()
    )
    q = F.percentile_approx("amount_cents", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy(normalised_type().alias("tax_type")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select(
        "tax_type", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def late_landing_report(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """In-period payments that landed after the period closed, per tax type
    and landing month."""
    df = payments(spark, data_dir)
    df = df.where(period_condition(df, "payment_date", start, end))
    closed = df.where(
        F.col("landed_at")
        >= F.lit(as_date(end)).cast("date").cast(df.schema["landed_at"].dataType)
        + F.expr("INTERVAL 1 DAY")
    )
    return closed.groupBy(
        "tax_type",
        F.trunc(F.to_date("landed_at"), "month").alias("landing_month"),
    ).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum("amount_cents").alias("late_cents"),
    )


def payment_problems(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a payment row fails, or null."""
    reason = (
        F.when(F.col("payment_date").isNull(), "no_date")
        .when(F.col("tax_type").isNull() | (F.trim(F.col("tax_type")) == ""), "no_tax_type")
        .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "bad_status")
        .when(F.col("amount_cents").isNull(), "no_amount")
    )
    return df.withColumn("reason", reason)


def payments_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the payment rows the report cannot use, with a reason.

    Writes the quarantine and the counts per reason; returns the quarantine.
    """
    checked = payment_problems(payments(spark, data_dir))
    failing = checked.where(F.col("reason").isNotNull()).select("row_seq", "landed_at", "reason")
    quarantine = publish_and_read(failing, workspace(spark, "tax", "payment_quarantine"))
    publish(
        quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")),
        workspace(spark, "tax", "payment_quarantine_counts"),
    )
    return quarantine


def tax_query_scan(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """One period read from the payment source with the filter at the source.

    Here the landed Parquet table stands for the source database; the period
    reaches the scan as pushed filters.  :func:`quarry.sources.jdbc.read_period`
    does the same against a database.
    """
    return payments_in_period(spark, data_dir, start, end)


def tax_client_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and calendar year: kept cents by status and in total, and
    the kept payments, for client statements.

    Each year is deduplicated on its own, exactly as the report for that
    year (first payment per client and lower-cased tax type), so a client's
    totals summed over tax types equal their share of that year's report.
    Null client ids form one group.
    """
    dated = payments(spark, data_dir).where(F.col("payment_date").isNotNull())
    dated = dated.withColumn("year", F.year("payment_date"))
    kept = keep_first_payments(dated, extra_keys=[F.col("year")])
    return kept.groupBy("client_id", "year").agg(
        F.count(F.lit(1)).alias("payments"),
        *pivot_cells("status", STATUSES, "amount_cents", "sum", STATUS_CENTS),
        F.sum("amount_cents").alias("total_cents"),
    )


def year_before(day) -> dt.date:
    """The same date one year earlier; 29 February becomes 28 February."""
    day = as_date(day)
    if (day.month, day.day) == (2, 29):
        return dt.date(day.year - 1, 2, 28)
    return day.replace(year=day.year - 1)


def lapsed_tax_clients(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Clients who paid a tax type in the year before the period, but not in it.

    Tax types compare trimmed and upper-cased.  Any row counts as a payment;
    a payment that landed again counts once in ``earlier_cents``.  Rows
    without client, tax type or date are left out.
    """
    kind = F.upper(F.trim("tax_type")).alias("tax_type")
    paid = payments(spark, data_dir).dropna(subset=["client_id", "tax_type", "payment_date"])
    current = between_dates(paid, "payment_date", start, end).select("client_id", kind).distinct()
    earlier = between_dates(paid, "payment_date", year_before(start), year_before(end))
    once = earlier.select(*[c for c in PAYMENT_COLUMNS if c != "landed_at"]).distinct()
    totals = once.groupBy("client_id", kind).agg(
        F.max("payment_date").alias("last_payment_date"),
        F.sum("amount_cents").alias("earlier_cents"),
    )
    return totals.join(current, ["client_id", "tax_type"], "left_anti")
