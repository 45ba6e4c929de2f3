"""Pre-aggregations that fix each input's grain before it is joined.

Each is a plain hash aggregate: Spark computes partial sums before the
shuffle, so a hot key costs one row per map task, not one per input row.
Sums skip NULLs and are NULL when every term is NULL; repeated rows count
each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.schemas import MONEY_SUM


def _money_sum(column: str) -> F.Column:
    return F.sum(column).cast(MONEY_SUM)


def returns_by_booking_month(returns: DataFrame) -> DataFrame:
    """Returns charged to their original sale: value and units per ``sale_id``."""
    return returns.groupBy("sale_id").agg(
        _money_sum("return_value").alias("total_return_value"),
        F.sum("return_units").alias("total_return_units"),
    )


def returns_by_return_month(returns: DataFrame) -> DataFrame:
    """Return value per brand, country and the month the goods came back."""
    return returns.groupBy("brand_id", "country_id", "return_month").agg(
        _money_sum("return_value").alias("return_value_received_this_month")
    )


def chargebacks_by_receipt_month(receipts: DataFrame) -> DataFrame:
    """Claims per brand, country and the month received (cash basis)."""
    return receipts.groupBy("brand_id", "country_id", F.col("receipt_month").alias("cash_month")).agg(
        _money_sum("chargeback_actual").alias("chargeback_cash_this_month")
    )


def _branded_units() -> F.Column:
    # Non-branded rows count 0 (not NULL); branded rows keep a NULL as NULL.
    return F.when(F.col("is_branded"), F.col("total_units")).otherwise(F.lit(0))


def market_units_by_segment(market_units: DataFrame) -> DataFrame:
    """Market units without their molecules: one row per class, sub-class, branding, country and month.

    Both totals below are the same over these few rows as over the whole market panel.
    """
    segment = ["therapeutic_class", "sub_class", "is_branded", "country_id", "month"]
    return market_units.groupBy(*segment).agg(F.sum("total_units").alias("total_units"))


def market_sub_class_totals(market_units: DataFrame) -> DataFrame:
    """All and branded units per class, sub-class, country and month."""
    return market_units.groupBy(
        "therapeutic_class", F.col("sub_class").alias("molecule_sub_class"), "country_id", "month"
    ).agg(
        F.sum("total_units").alias("sub_class_total_units"),
        F.sum(_branded_units()).alias("branded_only_total_units"),
    )


def market_class_totals(market_units: DataFrame) -> DataFrame:
    """All and branded units per class, country and month, across sub-classes."""
    return market_units.groupBy("therapeutic_class", "country_id", "month").agg(
        F.sum("total_units").alias("total_class_units"),
        F.sum(_branded_units()).alias("branded_only_units"),
    )


def net_revenue_by_ledger_grain(fact: DataFrame) -> DataFrame:
    """Governed net revenue rolled up to brand, country and month."""
    return fact.groupBy("brand_id", "country_id", "sale_month").agg(
        _money_sum("net_revenue").alias("governed_net_revenue")
    )
