"""Pasted tab-separated tax exports, stored one text line per row.

Each line is classified in the JVM as ``skipped`` (blank or a header line),
``parsed`` (six valid fields, typed) or ``rejected`` (with the first rule it
breaks).  Parsed, rejected and skipped lines always add up to all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names of an export's header line, in file order.
EXPORT_HEADER = ("CLIENT_ID", "TAX_TYPE", "STATUS", "PAYMENT_DATE", "ROW_SEQ", "AMOUNT")
HEADER_LINE = "\t".join(EXPORT_HEADER)
REJECT_REASONS = ("field_count", "bad_client_id", "bad_date", "bad_row_seq", "bad_amount")
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
TYPED_COLUMNS = (
    "file_id", "line_no", "client_id", "tax_type", "status", "payment_date", "row_seq", "amount_cents",
)


def _field(fields: Column, i: int) -> Column:
    value = F.get(fields, i)
    return F.when(value != "", value)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind``, ``reason`` and the typed fields to raw export lines."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = F.split(text, "\t", -1)
    client_t, type_t, status_t, date_t, seq_t, amount_t = (_field(fields, i) for i in range(6))
    client = _integer(client_t)
    row_seq = _integer(seq_t)
    payment_date = F.when(date_t.rlike(DATE_TEXT), date_t.try_cast("date"))
    cents = F.when(
        amount_t.rlike(AMOUNT_TEXT),
        F.try_multiply(amount_t.try_cast("decimal(38,2)"), F.lit(100)).try_cast("bigint"),
    )
    skipped = (text == "") | (text == HEADER_LINE)
    reason = (
        F.when(F.size(fields) != 6, "field_count")
        .when(client_t.isNotNull() & client.isNull(), "bad_client_id")
        .when(date_t.isNotNull() & payment_date.isNull(), "bad_date")
        .when(row_seq.isNull(), "bad_row_seq")
        .when(amount_t.isNotNull() & cents.isNull(), "bad_amount")
    )
    return lines.select(
        "*",
        F.when(skipped, "skipped").when(reason.isNotNull(), "rejected").otherwise("parsed").alias("kind"),
        F.when(~skipped, reason).alias("reason"),
        client.alias("client_id"),
        type_t.alias("tax_type"),
        status_t.alias("status"),
        payment_date.alias("payment_date"),
        row_seq.alias("row_seq"),
        cents.alias("amount_cents"),
    )


def parsed_payments(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "parsed").select(*TYPED_COLUMNS)


def rejected_lines(classified: DataFrame, line_col: str = "line") -> DataFrame:
    return classified.where(F.col("kind") == "rejected").select(
        "file_id", "line_no", "reason", F.col(line_col).alias("line")
    )
