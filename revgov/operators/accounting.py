"""Accounting rules applied to real feeds: valuation, accruals, lags, true-ups,
distributor stock and the finance extract.

Rates, prices and lags are inputs (the contract terms table or arguments),
never constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgov.functions import month_index, round_money, utc_date, z
from revgov.operators.sizing import broadcast_if_small
from revgov.schemas import MONEY_SUM


def sale_key(brand: str, country: str, month: str) -> F.Column:
    """The sale key ``S-<brand>-<country>-<yyyyMM>``, text kept as stored."""
    return F.concat(
        F.lit("S-"), F.col(brand), F.lit("-"), F.col(country), F.lit("-"), F.date_format(F.col(month), "yyyyMM")
    )


def value_units(sales: DataFrame, returns: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """Sales and returns valued at the brand's list price, with their sale key.

    One row per sale (kind 'sale', paid units, sale month) and per return
    (kind 'return', returned units, original sale month). ``value`` is units
    x list price to 2 places, NULL when units or the brand's terms are missing.
    """
    sale_rows = sales.select(
        F.lit("sale").alias("kind"),
        F.col("sale_id").alias("record_id"),
        "brand_id",
        "country_id",
        F.col("sale_month").alias("month"),
        F.col("paid_units_shipped").alias("units"),
    )
    return_rows = returns.select(
        F.lit("return").alias("kind"),
        F.col("return_id").alias("record_id"),
        "brand_id",
        "country_id",
        F.col("original_sale_month").alias("month"),
        F.col("return_units").alias("units"),
    )
    prices = broadcast_if_small(contract_terms.select("brand_id", "net_price"))
    rows = sale_rows.unionByName(return_rows).join(prices, "brand_id", "left")
    return rows.select(
        "kind",
        "record_id",
        sale_key("brand_id", "country_id", "month").alias("sale_key"),
        "units",
        round_money(F.col("units").cast("decimal(20,0)") * F.col("net_price"), 2).alias("value"),
    )


def with_contract_accruals(sales: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """Sales with their three accruals at contract rates: gross x rate.

    Each is rounded half away from zero to 2 places from the exact product;
    all three are NULL when gross is NULL or the brand has no terms.
    """
    terms = broadcast_if_small(contract_terms.select("brand_id", "govt_pct", "comm_pct", "cback_pct"))
    gross = F.col("gross_revenue")
    return sales.join(terms, "brand_id", "left").select(
        *sales.columns,
        round_money(gross * F.col("govt_pct"), 2).alias("govt_rebate_accrued"),
        round_money(gross * F.col("comm_pct"), 2).alias("commercial_rebate_accrued"),
        round_money(gross * F.col("cback_pct"), 2).alias("chargeback_accrued"),
    )


def accrue_deductions(sales: DataFrame, contract_terms: DataFrame) -> DataFrame:
    """Government, commercial and chargeback accruals of each sale."""
    return with_contract_accruals(sales.select("sale_id", "brand_id", "gross_revenue"), contract_terms)


def post_with_lag(accruals: DataFrame, lag_months: int | str) -> DataFrame:
    """Each accrual posted ``lag_months`` whole months after its sale month.

    ``lag_months`` is a number, or the name of a column holding each row's
    lag. Months carry across year ends (2024-12 plus 2 is 2025-02).
    """
    lag = F.col(lag_months) if isinstance(lag_months, str) else F.lit(int(lag_months))
    if isinstance(lag_months, int) and lag_months < 0:
        raise ValueError("lag must be 0 or more months")
    posting = F.trunc(F.add_months(F.col("sale_month"), lag), "month")
    return accruals.select("accrual_id", "sale_id", "sale_month", posting.alias("posting_month"))


def accrual_true_up(accruals: DataFrame, receipts: DataFrame) -> DataFrame:
    """Total claims received per sale against the amount accrued.

    One row per accrual row. ``chargeback_actual_total`` sums every claim on
    the sale (0 when none); ``variance_vs_accrual`` = total - accrued, NULL
    when the accrual is NULL. The distributor's own variance is not used.
    """
    claimed = receipts.groupBy("sale_id").agg(F.sum("chargeback_actual").alias("_claimed"))
    rows = accruals.join(claimed, "sale_id", "left")
    total = z("_claimed").cast(MONEY_SUM)
    return rows.select(
        "accrual_id",
        "sale_id",
        "chargeback_accrued",
        total.alias("chargeback_actual_total"),
        (total - F.col("chargeback_accrued")).cast(MONEY_SUM).alias("variance_vs_accrual"),
    )


def inventory_rollforward(sellthrough: DataFrame) -> DataFrame:
    """Distributor stock rolled forward per brand and country from zero.

    Movements are first summed to one row per brand, country and month, so
    the running window over each brand and country holds at most one row per
    month, however many movement rows the feed has. Closing stock is the
    running total of shipped - sold and may go negative.
    """
    return _rolled(_monthly_movements(sellthrough))


def balances_after(balances: DataFrame, late: DataFrame) -> DataFrame:
    """Month-end balances after further movements, from the earliest month that these change.

    ``balances`` are rows of :func:`inventory_rollforward`, ``late`` movements that they
    don't hold yet. Earlier months stay as they are, so they are not in the result; only
    the last balance before it is read of each brand and country. Movements without a
    month come before all others.
    """
    moved = _monthly_movements(late)
    at = F.coalesce("month", F.lit("0001-01-01").cast("date"))
    first = F.lit(moved.agg(F.min(at).cast("string")).first()[0]).cast("date")
    later = balances.where(at >= first).select(moved.columns).unionByName(moved).groupBy("brand_id", "country_id", "month")
    later = later.agg(F.sum("shipped").alias("shipped"), F.sum("sold").alias("sold"))
    before = balances.where(at < first).groupBy("brand_id", "country_id").agg(F.max_by("closing_units", at).alias("shipped"))
    # What was in stock counts as shipped in before the first month.
    before = before.withColumns({"month": F.lit(None).cast("date"), "sold": F.lit(0).cast("bigint"), "_later": F.lit(False)})
    rows = later.withColumn("_later", F.lit(True)).unionByName(before)
    return _rolled(rows, "_later").where("_later").drop("_later")


def _monthly_movements(sellthrough: DataFrame) -> DataFrame:
    return sellthrough.groupBy("brand_id", "country_id", "month").agg(
        z(F.sum("units_shipped_to_distributor")).cast("bigint").alias("shipped"),
        z(F.sum("units_sold_to_pharmacy")).cast("bigint").alias("sold"),
    )


def _rolled(monthly: DataFrame, *order: str) -> DataFrame:
    """Opening, available and closing stock of each month; ``order`` comes before the month and is kept."""
    running = (
        Window.partitionBy("brand_id", "country_id")
        .orderBy(*order, F.asc_nulls_first("month"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    closing = F.sum(F.col("shipped") - F.col("sold")).over(running)
    rolled = monthly.select("*", closing.alias("closing_units"))
    opening = F.col("closing_units") - F.col("shipped") + F.col("sold")
    return rolled.select(
        "brand_id",
        "country_id",
        "month",
        "shipped",
        "sold",
        opening.alias("opening_units"),
        (opening + F.col("shipped")).alias("available_units"),
        "closing_units",
        *order,
    )


def ledger_extract(fact: DataFrame) -> DataFrame:
    """Gross and governed net revenue per cell, in the ledger's layout."""
    return fact.groupBy("brand_id", "country_id", F.col("sale_month").alias("gl_month")).agg(
        F.sum("gross_revenue").cast(MONEY_SUM).alias("gl_gross_revenue"),
        F.sum("net_revenue").cast(MONEY_SUM).alias("gl_net_revenue"),
    )


def chargeback_claim_lag(receipts: DataFrame) -> DataFrame:
    """Claims per country by months from sale to receipt and receipt to load.

    ``lag_months`` counts whole months from the original sale month to the
    receipt month; ``load_delay_months`` from the receipt month to the month
    the claim was loaded (in UTC). The profile sizes how
    far back an incremental refresh must look.
    """
    lag = (month_index("receipt_month") - month_index("original_sale_month")).alias("lag_months")
    delay = (month_index(utc_date("loaded_at")) - month_index("receipt_month")).alias("load_delay_months")
    return receipts.groupBy("country_id", lag, delay).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("chargeback_actual").cast(MONEY_SUM).alias("claim_value"),
    )


def rebate_rate_drift(
    sales: DataFrame, rebates_govt: DataFrame, rebates_commercial: DataFrame, accruals: DataFrame, contract_terms: DataFrame
) -> DataFrame:
    """Deduction rates actually booked against the brand's contract rates.

    Per brand and month, over sales with positive gross revenue: each
    deduction's effective rate is 100 x its sum / gross revenue (a ratio of
    sums, unrounded), beside the contract rate as a percentage. A sale's gross
    revenue counts once and all its deductions count, also a second rebate on
    the same sale; repeated rows with the same id count once. Brands without
    contract terms get NULL contract rates.
    """

    def per_sale(feed: DataFrame, row_id: str, amount: str, name: str) -> DataFrame:
        return feed.groupBy(row_id, "sale_id").agg(F.max(amount).alias(name)).groupBy("sale_id").agg(F.sum(name).alias(name))

    sold = sales.where(F.col("gross_revenue") > 0)
    sold = sold.groupBy("sale_id", "brand_id", "sale_month").agg(F.max("gross_revenue").alias("gross_revenue"))
    sold = sold.join(per_sale(rebates_govt, "rebate_id", "govt_rebate_amount", "_govt"), "sale_id", "left")
    sold = sold.join(per_sale(rebates_commercial, "rebate_id", "commercial_rebate_amount", "_comm"), "sale_id", "left")
    sold = sold.join(per_sale(accruals, "accrual_id", "chargeback_accrued", "_cback"), "sale_id", "left")
    sums = sold.groupBy("brand_id", "sale_month").agg(
        F.sum("gross_revenue").cast(MONEY_SUM).alias("gross_revenue"), *(F.sum(z(c)).alias(c) for c in ("_govt", "_comm", "_cback"))
    )
    terms = broadcast_if_small(contract_terms.select("brand_id", "govt_pct", "comm_pct", "cback_pct"))
    rows = sums.join(terms, "brand_id", "left")

    def effective(column: str) -> F.Column:
        return (F.col(column) * 100).cast("double") / F.col("gross_revenue").cast("double")

    def contract(column: str) -> F.Column:
        return (F.col(column) * 100).cast("double")

    return rows.select(
        "brand_id",
        "sale_month",
        "gross_revenue",
        effective("_govt").alias("effective_govt_pct"),
        contract("govt_pct").alias("contract_govt_pct"),
        effective("_comm").alias("effective_commercial_pct"),
        contract("comm_pct").alias("contract_commercial_pct"),
        effective("_cback").alias("effective_chargeback_pct"),
        contract("cback_pct").alias("contract_chargeback_pct"),
    )
