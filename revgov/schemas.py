"""Declared schemas of the raw inputs.

Money is DECIMAL(18,2), contract rates are DECIMAL(9,4) fractions, months are
first-of-month DATEs and load times are TIMESTAMPs. Every column is nullable
so that the data checks, not the reader, find bad rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
# Sums of money are widened to the largest decimal precision.
MONEY_SUM = T.DecimalType(38, 2)
WHOLE_MONEY = T.DecimalType(38, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, TS, B = T.StringType(), T.DateType(), T.LongType(), T.TimestampType(), T.BooleanType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_sales": _schema(
        ("sale_id", S), ("brand_id", S), ("country_id", S), ("sale_month", D),
        ("paid_units_shipped", L), ("free_sample_units_shipped", L),
        ("gross_revenue", MONEY), ("net_price_per_unit", MONEY),
    ),
    "raw_rebates_govt": _schema(
        ("rebate_id", S), ("sale_id", S), ("brand_id", S), ("country_id", S),
        ("rebate_month", D), ("govt_rebate_amount", MONEY), ("govt_rebate_pct_applied", RATE),
    ),
    "raw_rebates_commercial": _schema(
        ("rebate_id", S), ("sale_id", S), ("brand_id", S), ("country_id", S),
        ("rebate_month", D), ("commercial_rebate_amount", MONEY),
        ("commercial_rebate_pct_applied", RATE),
    ),
    "raw_chargebacks_accrual": _schema(
        ("accrual_id", S), ("sale_id", S), ("brand_id", S), ("country_id", S),
        ("sale_month", D), ("chargeback_accrued", MONEY),
    ),
    "raw_chargebacks_actual": _schema(
        ("receipt_id", S), ("sale_id", S), ("brand_id", S), ("country_id", S),
        ("original_sale_month", D), ("receipt_month", D), ("chargeback_actual", MONEY),
        ("variance_vs_accrual", MONEY), ("loaded_at", TS),
    ),
    "raw_distributor_sellthrough": _schema(
        ("sellthrough_id", S), ("sale_id", S), ("brand_id", S), ("country_id", S),
        ("month", D), ("units_shipped_to_distributor", L), ("units_sold_to_pharmacy", L),
        ("units_in_distributor_inventory", L),
    ),
    "raw_returns": _schema(
        ("return_id", S), ("sale_id", S), ("brand_id", S), ("country_id", S),
        ("original_sale_month", D), ("return_month", D), ("return_units", L),
        ("return_value", MONEY), ("loaded_at", TS),
    ),
    "raw_market_units": _schema(
        ("molecule", S), ("therapeutic_class", S), ("sub_class", S), ("is_branded", B),
        ("country_id", S), ("month", D), ("total_units", L),
    ),
    # The ledger extract carries its month as ISO text; load_ledger types it.
    "finance_gl": _schema(
        ("brand_id", S), ("country_id", S), ("gl_month", S),
        ("gl_gross_revenue", MONEY), ("gl_net_revenue", MONEY),
    ),
    "brand_lookup": _schema(
        ("brand_id", S), ("brand_name", S), ("therapeutic_class", S), ("sub_class", S),
        ("molecule", S),
    ),
    "country_lookup": _schema(
        ("country_id", S), ("country_name", S), ("currency", S), ("region", S),
    ),
    "contract_terms": _schema(
        ("brand_id", S), ("net_price", MONEY), ("govt_pct", RATE), ("comm_pct", RATE),
        ("cback_pct", RATE),
    ),
}

# The eight raw feeds that staging and the fact read.
RAW_FEEDS = (
    "raw_sales",
    "raw_rebates_govt",
    "raw_rebates_commercial",
    "raw_chargebacks_accrual",
    "raw_chargebacks_actual",
    "raw_distributor_sellthrough",
    "raw_returns",
    "raw_market_units",
)

# The typed ledger, as load_ledger returns it.
LEDGER_SCHEMA = _schema(
    ("brand_id", S), ("country_id", S), ("gl_month", D),
    ("gl_gross_revenue", MONEY), ("gl_net_revenue", MONEY),
)
