"""Staging: one-to-one typed projections of the raw feeds.

Staging never filters or deduplicates, so every staged table has exactly as
many rows as its raw table; repeated rows are left for the checks to find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_sales(raw_sales: DataFrame) -> DataFrame:
    """Sales with ``total_units_shipped`` = paid + free units (NULL if either is)."""
    return raw_sales.select(
        "sale_id",
        "brand_id",
        "country_id",
        "sale_month",
        "paid_units_shipped",
        "free_sample_units_shipped",
        (F.col("paid_units_shipped") + F.col("free_sample_units_shipped")).alias("total_units_shipped"),
        "gross_revenue",
        "net_price_per_unit",
    )


def stg_rebates_govt(raw: DataFrame) -> DataFrame:
    """Government rebate amount and contract rate (a fraction) per rebate row."""
    return raw.select(
        "rebate_id", "sale_id", "brand_id", "country_id", "rebate_month",
        "govt_rebate_amount", "govt_rebate_pct_applied",
    )


def stg_rebates_commercial(raw: DataFrame) -> DataFrame:
    """Commercial rebate amount and contract rate (a fraction) per rebate row."""
    return raw.select(
        "rebate_id", "sale_id", "brand_id", "country_id", "rebate_month",
        "commercial_rebate_amount", "commercial_rebate_pct_applied",
    )


def stg_chargebacks_accrual(raw: DataFrame) -> DataFrame:
    """Chargebacks estimated in each sale's own month."""
    return raw.select("accrual_id", "sale_id", "brand_id", "country_id", "sale_month", "chargeback_accrued")


def stg_chargebacks_actual(raw: DataFrame) -> DataFrame:
    """Distributor claims with sale month, receipt month and reported variance."""
    return raw.select(
        "receipt_id", "sale_id", "brand_id", "country_id", "original_sale_month",
        "receipt_month", "chargeback_actual", "variance_vs_accrual",
    )


def stg_returns(raw: DataFrame) -> DataFrame:
    """Returns with both the booking (original sale) month and the return month."""
    return raw.select(
        "return_id", "sale_id", "brand_id", "country_id", "original_sale_month",
        "return_month", "return_units", "return_value",
    )


def stg_sellthrough(raw: DataFrame) -> DataFrame:
    """Distributor movements with ``sellthrough_rate`` = sold / shipped.

    The rate is an unrounded fraction, NULL when nothing was shipped or the
    sold figure is missing; it can exceed 1 because distributors also sell
    stock carried from earlier months.
    """
    shipped = F.col("units_shipped_to_distributor")
    sold = F.col("units_sold_to_pharmacy")
    rate = sold.cast("double") / F.when(shipped != 0, shipped).cast("double")
    return raw.select(
        "sellthrough_id", "sale_id", "brand_id", "country_id", "month",
        "units_shipped_to_distributor", "units_sold_to_pharmacy",
        "units_in_distributor_inventory", rate.alias("sellthrough_rate"),
    )


# Staged table name -> (raw table name, staging function).
STAGING = {
    "stg_sales": ("raw_sales", stg_sales),
    "stg_rebates_govt": ("raw_rebates_govt", stg_rebates_govt),
    "stg_rebates_commercial": ("raw_rebates_commercial", stg_rebates_commercial),
    "stg_chargebacks_accrual": ("raw_chargebacks_accrual", stg_chargebacks_accrual),
    "stg_chargebacks_actual": ("raw_chargebacks_actual", stg_chargebacks_actual),
    "stg_returns": ("raw_returns", stg_returns),
    "stg_sellthrough": ("raw_distributor_sellthrough", stg_sellthrough),
}
