"""The governed (officially agreed) revenue measures, fact and report.

Net revenue deducts both rebates, the accrued chargeback and the returns
charged back to the original sale, with no floor at 0. Units sold are paid
units only. Market share divides by the brand's sub-class market, and its
"branded only" variant by branded units within that sub-class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revgov.functions import pct, round_money, to_double
from revgov.operators.joins import REPEATS, attach_brand_attributes, attach_market_denominators
from revgov.operators.sizing import broadcast_if_small
from revgov.operators.skew import SALT
from revgov.schemas import MONEY, MONEY_SUM

FACT_COLUMNS = [
    "sale_id", "brand_id", "country_id", "sale_month", "units_sold", "free_sample_units",
    "units_sellthrough", "gross_revenue", "net_price_per_unit", "govt_rebate_amount",
    "commercial_rebate_amount", "chargeback_accrued", "returns_on_booking_month", "return_units",
    "net_revenue", "total_deductions", "brand_name", "therapeutic_class", "sub_class",
    "sub_class_total_units", "branded_only_total_units", "market_share_pct_sub_class",
    "market_share_pct_branded_only", "net_revenue_margin_pct",
]

_TYPES = {
    "units_sold": T.LongType(), "free_sample_units": T.LongType(), "units_sellthrough": T.LongType(),
    "return_units": T.LongType(), "sub_class_total_units": T.LongType(), "branded_only_total_units": T.LongType(),
    "sale_month": T.DateType(), "gross_revenue": MONEY, "net_price_per_unit": MONEY, "govt_rebate_amount": MONEY,
    "commercial_rebate_amount": MONEY, "chargeback_accrued": MONEY, "returns_on_booking_month": MONEY_SUM,
    "net_revenue": MONEY_SUM, "total_deductions": MONEY_SUM, "market_share_pct_sub_class": T.DoubleType(),
    "market_share_pct_branded_only": T.DoubleType(), "net_revenue_margin_pct": T.DoubleType(),
}
# The stored fact's schema, as build_fact produces it.
FACT_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in FACT_COLUMNS])

REPORT_COLUMNS = [
    "sale_id", "brand_id", "brand_name", "therapeutic_class", "sub_class", "country_id",
    "country_name", "region", "sale_month", "gross_revenue", "govt_rebate_deduction",
    "commercial_rebate_deduction", "chargeback_deduction", "returns_deduction", "total_deductions",
    "net_revenue", "net_revenue_margin_pct", "units_sold_ship_in", "free_sample_units",
    "units_sold_sellthrough", "return_units", "market_denominator_units", "market_share_pct",
    "market_share_pct_branded_only",
]


def total_deductions_expr() -> F.Column:
    """Both rebates + accrued chargeback + booking-month returns (each 0 if missing)."""
    return (
        F.col("govt_rebate") + F.col("commercial_rebate") + F.col("chargeback_accrual")
        + F.col("returns_on_booking_month")
    ).cast(MONEY_SUM)


def gross_to_net(components: DataFrame) -> DataFrame:
    """Total deductions and net revenue per sale-component row.

    ``net_revenue + total_deductions == gross_revenue`` wherever gross is
    known; net is NULL when gross is NULL and may be negative.
    """
    deductions = total_deductions_expr()
    return components.select(
        "sale_id",
        "gross_revenue",
        deductions.alias("total_deductions"),
        (F.col("gross_revenue") - deductions).cast(MONEY_SUM).alias("net_revenue"),
    )


def governed_units(components: DataFrame) -> DataFrame:
    """Paid units sold, free samples, sell-through (falls back to paid) and returned units."""
    return components.select(
        "sale_id",
        F.col("paid_units_shipped").alias("units_sold"),
        F.col("free_sample_units_shipped").alias("free_sample_units"),
        F.col("sellthrough_units").alias("units_sellthrough"),
        F.col("return_units"),
    )


def market_share(denominators: DataFrame) -> DataFrame:
    """Paid units as a percentage (2 places) of the sub-class and branded sub-class market.

    ``denominators`` are the rows of the market-denominator join, which carry
    ``paid_units_shipped``. A missing market gives 0 units and a NULL share.
    """
    return denominators.select(
        "sale_id",
        F.col("sub_class_units").alias("sub_class_total_units"),
        F.col("branded_sub_class_units").alias("branded_only_total_units"),
        to_double(pct("paid_units_shipped", "sub_class_units", 2)).alias("market_share_pct_sub_class"),
        to_double(pct("paid_units_shipped", "branded_sub_class_units", 2)).alias("market_share_pct_branded_only"),
    )


def net_revenue_margin(gross_net: DataFrame) -> DataFrame:
    """Net revenue as a percentage of gross, to 2 places; NULL when gross is 0 or NULL."""
    return gross_net.select(
        "sale_id",
        "gross_revenue",
        "net_revenue",
        to_double(pct("net_revenue", "gross_revenue", 2)).alias("net_revenue_margin_pct"),
    )


def build_fact(components: DataFrame, brand_lookup: DataFrame, sub_class_totals: DataFrame) -> DataFrame:
    """The governed revenue fact: one row per sale-component row, 24 columns.

    ``components`` is :func:`revgov.operators.joins.sale_components` output.
    Brand attributes come from the brand master (NULL when absent) and the
    market denominators from the sub-class totals of the brand's class and
    sub-class in the sale's country and month. Marks of repeated sales are kept.
    """
    rows = attach_brand_attributes(components, brand_lookup)
    rows = attach_market_denominators(rows, sub_class_totals=sub_class_totals)
    deductions = total_deductions_expr()
    net = (F.col("gross_revenue") - deductions).cast(MONEY_SUM)
    measured = rows.select(
        "*",
        deductions.alias("total_deductions"),
        net.alias("net_revenue"),
    )
    return measured.select(
        "sale_id",
        "brand_id",
        "country_id",
        "sale_month",
        F.col("paid_units_shipped").alias("units_sold"),
        F.col("free_sample_units_shipped").alias("free_sample_units"),
        F.col("sellthrough_units").alias("units_sellthrough"),
        "gross_revenue",
        "net_price_per_unit",
        F.col("govt_rebate").alias("govt_rebate_amount"),
        F.col("commercial_rebate").alias("commercial_rebate_amount"),
        F.col("chargeback_accrual").alias("chargeback_accrued"),
        "returns_on_booking_month",
        "return_units",
        "net_revenue",
        "total_deductions",
        "brand_name",
        "therapeutic_class",
        "sub_class",
        F.col("sub_class_units").alias("sub_class_total_units"),
        F.col("branded_sub_class_units").alias("branded_only_total_units"),
        to_double(pct("paid_units_shipped", "sub_class_units", 2)).alias("market_share_pct_sub_class"),
        to_double(pct("paid_units_shipped", "branded_sub_class_units", 2)).alias("market_share_pct_branded_only"),
        to_double(pct("net_revenue", "gross_revenue", 2)).alias("net_revenue_margin_pct"),
        *[name for name in (REPEATS, SALT) if name in components.columns],
    )


def governed_report(fact: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """The fact renamed and rounded for consumers, with country name and region.

    Each money column is rounded to whole units on its own, so rounded parts
    need not add up; the 2-place margin is rounded again to 1 place. The
    result is not sorted; :func:`revgov.operators.reports.sort_report` orders it.
    """
    countries = broadcast_if_small(country_lookup.select("country_id", "country_name", "region"))
    rows = fact.join(countries, "country_id", "left")
    margin_1dp = F.round(F.col("net_revenue_margin_pct").cast("decimal(20,2)"), 1)
    return rows.select(
        "sale_id",
        "brand_id",
        "brand_name",
        "therapeutic_class",
        "sub_class",
        "country_id",
        "country_name",
        "region",
        "sale_month",
        round_money("gross_revenue").alias("gross_revenue"),
        round_money("govt_rebate_amount").alias("govt_rebate_deduction"),
        round_money("commercial_rebate_amount").alias("commercial_rebate_deduction"),
        round_money("chargeback_accrued").alias("chargeback_deduction"),
        round_money("returns_on_booking_month").alias("returns_deduction"),
        round_money("total_deductions").alias("total_deductions"),
        round_money("net_revenue").alias("net_revenue"),
        to_double(margin_1dp).alias("net_revenue_margin_pct"),
        F.col("units_sold").alias("units_sold_ship_in"),
        "free_sample_units",
        F.col("units_sellthrough").alias("units_sold_sellthrough"),
        "return_units",
        F.col("sub_class_total_units").alias("market_denominator_units"),
        F.col("market_share_pct_sub_class").alias("market_share_pct"),
        "market_share_pct_branded_only",
    )
