"""Payments to check before a report is filed: paid twice, or far too large."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.asof import previous_in_order
from quarry.operators.medians import exact_medians
from quarry.plans.tax import payments
from quarry.session import workspace
from quarry.sources.sinks import publish_and_read

NEEDED = ("client_id", "tax_type", "payment_date", "amount_cents")


def distinct_payments(landed: DataFrame) -> DataFrame:
    """Usable payments with a count of those alike in client, type, amount, date and number.

    Payments that landed again count once; tax types are trimmed and upper-cased.
    """
    usable = landed.drop("landed_at").dropna(subset=list(NEEDED)).where(F.col("amount_cents") > 0)
    return (
        usable.withColumns({
            "tax_type": F.upper(F.trim("tax_type")), "amount_cents": F.col("amount_cents").cast("long"),
        })
        .distinct()
        .groupBy("client_id", "tax_type", "amount_cents", "payment_date", "row_seq")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
    )


def payments_to_review(
    spark: SparkSession, data_dir: str, max_days: int = 7, times_typical: int = 100
) -> DataFrame:
    """Payments that repeat one of the last ``max_days`` days, or are at least
    ``times_typical`` times the client's median for the tax type.

    ``double_of`` is the ``row_seq`` of the latest earlier payment with the
    same client, tax type and amount.
    """
    paid = publish_and_read(distinct_payments(payments(spark, data_dir)), workspace(spark, "tax", "distinct_payments"))
    # Stored, so that no aggregate stands between the exchange and the join and
    # Spark can split the payments of a client with very many.
    typical = publish_and_read(
        exact_medians(paid, ["client_id", "tax_type"], "amount_cents", "typical_cents", "copies"),
        workspace(spark, "tax", "typical_payments"),
    )
    same = F.struct("client_id", "tax_type", "amount_cents")
    ordered = previous_in_order(
        paid.withColumn("same", same), "same", ["payment_date", "row_seq"], [], bucket_unit="month"
    )
    recent = F.date_diff("payment_date", "previous.payment_date") <= max_days
    judged = ordered.join(typical, ["client_id", "tax_type"]).select(
        "row_seq", "client_id", "tax_type", "payment_date", "amount_cents",
        F.when(recent, F.col("previous.row_seq")).alias("double_of"), "typical_cents",
        (F.col("amount_cents") >= times_typical * F.col("typical_cents")).alias("too_large"), "copies",
    )
    found = judged.where(F.col("double_of").isNotNull() | F.col("too_large"))
    return found.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")
