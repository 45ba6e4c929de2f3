"""Divergence scenarios: how far rival definitions of a metric drift apart.

Each scenario computes the rival figures and a spread from per-sale
components, exactly in decimals; the spreads are percentages (1 place) or
percentage points, and each keeps the sign of its own base, so a negative
base gives a negative spread.

1. rebate netting       four teams deduct none, some or all deductions
2. chargeback timing    accrued chargeback vs claims received that month
3. ship-in vs sell-through  paid units shipped vs units sold to pharmacies
4. return dating        returns charged to the sale vs to the return month
5. market share         sub-class vs branded class vs whole class denominator
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.functions import pct, to_double, z
from revgov.schemas import MONEY, MONEY_SUM

IDENTITY = ["sale_id", "brand_id", "country_id", "sale_month"]

# Scenario key -> spread column, in presentation order.
SCENARIO_SPREADS = {
    "rebate_netting": "s1_variance_pct",
    "chargeback_timing": "s2_variance_pct",
    "sellthrough_vs_shipin": "s3_variance_pct",
    "returns_allocation": "s4_variance_pct",
    "market_share_denominator": "s5_market_share_spread_pp",
}


def _c(name: str) -> Column:
    return F.col(name)


def rebate_netting_figures() -> dict[str, Column]:
    """Scenario 1 as exact decimals: four team figures and their spread.

    Reads ``gross_revenue``, ``govt_rebate``, ``commercial_rebate`` and
    ``chargeback_accrual``; the spread is ``pct(max - min, min, 1)``.
    """
    a = _c("gross_revenue")
    b = (a - _c("govt_rebate")).cast(MONEY_SUM)
    c = (b - _c("commercial_rebate")).cast(MONEY_SUM)
    d = (c - _c("chargeback_accrual")).cast(MONEY_SUM)
    hi, lo = F.greatest(a, b, c, d), F.least(a, b, c, d)
    return {
        "s1_team_a_no_rebates": a.cast(MONEY),
        "s1_team_b_govt_only": b,
        "s1_team_c_govt_and_commercial": c,
        "s1_team_d_all_deductions": d,
        "s1_variance_pct": pct(hi - lo, lo, 1),
    }


def chargeback_timing_figures() -> dict[str, Column]:
    """Scenario 2: accrual basis vs cash basis; neither deducts returns.

    Reads the rebates, ``chargeback_accrual`` and ``chargeback_cash`` (claims
    received in the sale's brand, country and month, whichever sale they are for).
    """
    base = _c("gross_revenue") - _c("govt_rebate") - _c("commercial_rebate")
    accrual = (base - _c("chargeback_accrual")).cast(MONEY_SUM)
    cash = (base - _c("chargeback_cash")).cast(MONEY_SUM)
    return {
        "s2_accrual_basis": accrual,
        "s2_cash_basis": cash,
        "s2_variance_pct": pct(F.abs(accrual - cash), accrual, 1),
    }


def sellthrough_figures() -> dict[str, Column]:
    """Scenario 3: paid units shipped vs units sold on (sell-through may exceed it)."""
    ship_in, sold = _c("paid_units_shipped"), _c("sellthrough_units")
    return {
        "s3_ship_in_units": ship_in,
        "s3_sellthrough_units": sold,
        "s3_variance_pct": pct(F.abs(ship_in - sold), ship_in, 1),
    }


def returns_allocation_figures() -> dict[str, Column]:
    """Scenario 4: returns on the booking month vs on the month they came back.

    The booking-month figure equals governed net revenue.
    """
    base = _c("gross_revenue") - _c("govt_rebate") - _c("commercial_rebate") - _c("chargeback_accrual")
    booking = (base - _c("returns_on_booking_month")).cast(MONEY_SUM)
    returned = (base - _c("returns_on_return_month")).cast(MONEY_SUM)
    return {
        "s4_returns_on_booking_month": booking,
        "s4_returns_on_return_month": returned,
        "s4_variance_pct": pct(F.abs(booking - returned), booking, 1),
    }


def market_share_figures() -> dict[str, Column]:
    """Scenario 5: three shares (2 places) and their spread in points (1 place).

    Reads ``paid_units_shipped``, ``sub_class_units``, ``branded_class_units``
    (branded units of the whole class) and ``total_class_units``. NULL shares
    are ignored and an all-NULL extreme counts as 0, so three NULL shares or a
    single share give a spread of 0.
    """
    units = _c("paid_units_shipped")
    sub = pct(units, _c("sub_class_units"), 2)
    branded = pct(units, _c("branded_class_units"), 2)
    total = pct(units, _c("total_class_units"), 2)
    spread = F.round(z(F.greatest(sub, branded, total)) - z(F.least(sub, branded, total)), 1)
    return {
        "s5_market_share_sub_class": sub,
        "s5_market_share_branded_only": branded,
        "s5_market_share_total_class": total,
        "s5_market_share_spread_pp": spread,
    }


def _present(figures: dict[str, Column]) -> list[Column]:
    # Spreads and shares are published as doubles; money and units keep their types.
    out = []
    for name, column in figures.items():
        as_double = "variance" in name or "share" in name or "spread" in name
        out.append((to_double(column) if as_double else column).alias(name))
    return out


def divergence_rebate_netting(components: DataFrame) -> DataFrame:
    """Scenario 1 per sale-component row."""
    return components.select(*IDENTITY, *_present(rebate_netting_figures()))


def divergence_chargeback_timing(components_with_cash: DataFrame) -> DataFrame:
    """Scenario 2 per sale-component row (rows carry ``chargeback_cash``)."""
    return components_with_cash.select(*IDENTITY, *_present(chargeback_timing_figures()))


def divergence_sellthrough(components: DataFrame) -> DataFrame:
    """Scenario 3 per sale-component row."""
    return components.select(*IDENTITY, *_present(sellthrough_figures()))


def divergence_returns_allocation(components_with_returns: DataFrame) -> DataFrame:
    """Scenario 4 per sale-component row (rows carry ``returns_on_return_month``)."""
    return components_with_returns.select(*IDENTITY, *_present(returns_allocation_figures()))


def divergence_market_share(denominators: DataFrame) -> DataFrame:
    """Scenario 5 per market-denominator row (rows carry ``paid_units_shipped``)."""
    return denominators.select(*IDENTITY, *_present(market_share_figures()))


DIVERGENCE_COLUMNS = [
    "sale_id", "brand_id", "brand_name", "therapeutic_class", "sub_class", "country_id", "sale_month",
    "gross_revenue", "paid_units_shipped", "free_sample_units_shipped", "govt_rebate",
    "commercial_rebate", "chargeback_accrual", "chargeback_cash", "sellthrough_units",
    "returns_on_booking_month", "returns_on_return_month", "sub_class_market_units",
    "branded_only_market_units", "total_class_market_units",
    "s1_team_a_no_rebates", "s1_team_b_govt_only", "s1_team_c_govt_and_commercial",
    "s1_team_d_all_deductions", "s2_accrual_basis", "s2_cash_basis", "s3_ship_in_units",
    "s3_sellthrough_units", "s4_returns_on_booking_month", "s4_returns_on_return_month",
    "s5_market_share_sub_class", "s5_market_share_branded_only", "s5_market_share_total_class",
    "governed_net_revenue", "governed_units_sold", "governed_market_share_pct",
    "s1_variance_pct", "s2_variance_pct", "s3_variance_pct", "s4_variance_pct",
    "s5_market_share_spread_pp",
]


def fact_as_components(fact: DataFrame, *more: Column) -> DataFrame:
    """Read the fact's columns back under their sale-component names, and ``more`` columns.

    Every fact row is one sale-component row plus brand attributes and the
    sub-class denominators, so the divergence report can start from the
    stored fact instead of repeating the component joins.
    """
    return fact.select(
        "sale_id", "brand_id", "country_id", "sale_month", "gross_revenue",
        F.col("units_sold").alias("paid_units_shipped"),
        F.col("free_sample_units").alias("free_sample_units_shipped"),
        F.col("govt_rebate_amount").alias("govt_rebate"),
        F.col("commercial_rebate_amount").alias("commercial_rebate"),
        F.col("chargeback_accrued").alias("chargeback_accrual"),
        "returns_on_booking_month", "return_units",
        F.col("units_sellthrough").alias("sellthrough_units"),
        "brand_name", "therapeutic_class", "sub_class",
        F.col("sub_class_total_units").alias("sub_class_units"),
        *more,
    )


def _all_figures() -> dict[str, Column]:
    return {
        **rebate_netting_figures(),
        **chargeback_timing_figures(),
        **sellthrough_figures(),
        **returns_allocation_figures(),
        **market_share_figures(),
    }


def scenario_spreads(rows: DataFrame) -> DataFrame:
    """``sale_id``, ``brand_id``, ``brand_name`` and the spread of every scenario.

    ``rows`` are those of :func:`metric_divergence`; the governed values aren't needed.
    """
    figures = _all_figures()
    spreads = {name: figures[name] for name in SCENARIO_SPREADS.values()}
    return rows.select("sale_id", "brand_id", "brand_name", *_present(spreads))


def metric_divergence(rows: DataFrame) -> DataFrame:
    """The 41-column divergence report from fully attached rows.

    ``rows`` are sale-component rows carrying brand attributes,
    ``chargeback_cash``, ``returns_on_return_month``, ``sub_class_units``,
    ``branded_class_units``, ``total_class_units`` and the three governed
    values (see :func:`revgov.plans.build.divergence_rows`).
    """
    figures = _all_figures()
    presented = dict(zip(figures, _present(figures)))
    return rows.select(
        "sale_id", "brand_id", "brand_name", "therapeutic_class", "sub_class", "country_id", "sale_month",
        "gross_revenue", "paid_units_shipped", "free_sample_units_shipped", "govt_rebate",
        "commercial_rebate", "chargeback_accrual", "chargeback_cash", "sellthrough_units",
        "returns_on_booking_month", "returns_on_return_month",
        F.col("sub_class_units").alias("sub_class_market_units"),
        F.col("branded_class_units").alias("branded_only_market_units"),
        F.col("total_class_units").alias("total_class_market_units"),
        *[presented[name] for name in DIVERGENCE_COLUMNS[20:33]],
        "governed_net_revenue", "governed_units_sold", "governed_market_share_pct",
        *[presented[name] for name in DIVERGENCE_COLUMNS[36:]],
    )
