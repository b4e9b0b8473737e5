"""Tax exports pasted as tab-separated text: load, quarantine and report.

The typed rows and the quarantine are projections of the same rules, each
written straight from the landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.firsts import first_by
from quarry.operators.periods import between_dates
from quarry.plans.tax import PERIOD_END, PERIOD_START, dedup_keys, report_from_kept, STATUS_CENTS
from quarry.session import workspace
from quarry.sources.exports import classify_lines, parsed_payments, rejected_lines
from quarry.sources.sinks import publish, publish_and_read
from quarry.sources.tables import read_table


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines, one row per file and line number."""
    return read_table(spark, data_dir, "tax_export_lines")


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its kind, reject reason and typed fields."""
    return classify_lines(export_lines(spark, data_dir))


def tax_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed payments and the quarantine; return the typed rows."""
    lines = classified(spark, data_dir)
    publish(rejected_lines(lines), workspace(spark, "tax_exports", "rejects"))
    return publish_and_read(parsed_payments(lines), workspace(spark, "tax_exports", "payments"))


def tax_extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that fail parsing, with their first failing rule."""
    return rejected_lines(classified(spark, data_dir))


def tax_report_from_extract(
    spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """The tax report straight from the exports: parse, period, first rows, pivot."""
    parsed = parsed_payments(classified(spark, data_dir))
    kept = first_by(
        between_dates(parsed, "payment_date", start, end),
        dedup_keys(),
        ["row_seq", "file_id", "line_no"],
    )
    return report_from_kept(kept).select(
        "tax_type", "payments", *STATUS_CENTS, "total_cents", "share"
    )
