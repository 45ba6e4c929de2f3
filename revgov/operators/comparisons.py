"""Comparisons over time and between teams: market shares, net revenue and reported figures.

A period meets the one a year earlier by moving each sum a year ahead and adding
both up, so nothing is joined to itself.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.functions import div_round, pct, period_start, to_double, z
from revgov.operators.divergence import chargeback_timing_figures, rebate_netting_figures, returns_allocation_figures
from revgov.operators.governed import total_deductions_expr
from revgov.schemas import MONEY_SUM

MARKET = ["therapeutic_class", "sub_class", "country_id", "quarter_start"]

#: Name of a team's definition of net revenue -> its figure in the divergence scenarios.
DEFINITIONS = {
    "no_deductions": "s1_team_a_no_rebates",
    "govt_only": "s1_team_b_govt_only",
    "govt_and_commercial": "s1_team_c_govt_and_commercial",
    "accrual_basis": "s1_team_d_all_deductions",
    "cash_basis": "s2_cash_basis",
    "returns_on_booking_month": "s4_returns_on_booking_month",
    "returns_on_return_month": "s4_returns_on_return_month",
}


def _beside_prior_year(quarters: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Each group's sums in a quarter, and a year earlier as ``prior_<name>``; absent ones are 0.

    ``quarters`` has one row per ``keys`` and ``quarter_start``; ``sums`` gives the type of
    each summed column. A group has rows up to a year after its last quarter.
    """
    nothing = {name: F.lit(0).cast(kind) for name, kind in sums.items()}
    now = quarters.select(*keys, "quarter_start", *sums, *[nothing[n].alias(f"prior_{n}") for n in sums])
    later = F.add_months("quarter_start", 12).alias("quarter_start")
    then = quarters.select(*keys, later, *[nothing[n].alias(n) for n in sums], *[F.col(n).alias(f"prior_{n}") for n in sums])
    both = {f"{prior}{name}": kind for prior in ("", "prior_") for name, kind in sums.items()}
    return now.unionByName(then).groupBy(*keys, "quarter_start").agg(*[F.sum(n).cast(k).alias(n) for n, k in both.items()])


def competitor_share_shift(market_units: DataFrame) -> DataFrame:
    """Every molecule's share of its sub-class market per country and quarter, against a year earlier.

    Lists each molecule sold in the quarter or a year before it, for quarters in which the
    market has rows: one that vanished has a share of 0. Shares have 2 places; a share of
    a market without units is NULL, and so is its change.
    """
    competitor = [*MARKET[:3], "molecule", "is_branded"]
    quarters = market_units.groupBy(*competitor, period_start("month", "quarter").alias("quarter_start")).agg(
        z(F.sum("total_units")).alias("units")
    )
    totals = quarters.groupBy(*MARKET).agg(F.sum("units").alias("market"))
    before = totals.select(*MARKET[:3], F.add_months("quarter_start", 12).alias("quarter_start"), F.col("market").alias("prior_market"))
    shifts = _beside_prior_year(quarters, competitor, {"units": "bigint"})
    rows = shifts.join(totals, MARKET).join(before, MARKET, "left").select(
        *MARKET, "molecule", "is_branded", "units", "prior_units",
        pct("units", "market", 2).alias("share"), pct("prior_units", "prior_market", 2).alias("prior_share"),
    )
    return rows.select(
        *MARKET, "molecule", "is_branded", "units", "prior_units",
        to_double("share").alias("share_pct"), to_double("prior_share").alias("prior_share_pct"),
        to_double(F.col("share") - F.col("prior_share")).alias("share_change_pp"),
    )


def quarterly_revenue(components: DataFrame) -> DataFrame:
    """Units, gross and governed net revenue per brand, country and quarter, of rows with a known gross."""
    net = F.col("gross_revenue") - total_deductions_expr()
    quarter = period_start("sale_month", "quarter").alias("quarter_start")
    return components.where("gross_revenue is not null").groupBy("brand_id", "country_id", quarter).agg(
        z(F.sum("paid_units_shipped")).alias("units"),
        F.sum("gross_revenue").cast(MONEY_SUM).alias("gross"),
        F.sum(net.cast(MONEY_SUM)).cast(MONEY_SUM).alias("net_revenue"),
    )


def revenue_change_bridge(quarters: DataFrame) -> DataFrame:
    """Each brand's change in net revenue on a year earlier, as volume, price and deduction effects.

    ``quarters`` are rows of :func:`quarterly_revenue`. Last year's net revenue is carried
    forward first by units, then by gross revenue: the first step is the effect of volume,
    the second that of price, and what remains that of deductions. A brand without units
    or gross revenue in either quarter started or stopped, and its whole change is that.
    The four effects add up to the change.
    """
    span = quarters.agg(F.add_months(F.min("quarter_start"), 12), F.max("quarter_start")).first()
    rows = _beside_prior_year(quarters, ["brand_id", "country_id"], {"units": "bigint", "gross": MONEY_SUM, "net_revenue": MONEY_SUM})
    rows = rows.where(F.col("quarter_start").between(*[F.lit(day).cast("date") for day in span]))
    before, now = F.col("prior_net_revenue"), F.col("net_revenue")
    compared = (F.col("prior_units") > 0) & (F.col("prior_gross") > 0) & (F.col("units") > 0) & (F.col("gross") > 0)
    rows = rows.select(
        "*", (now - before).cast(MONEY_SUM).alias("change"), compared.alias("_compared"),
        div_round(before * F.col("units"), "prior_units", 2).alias("_at_volume"),
        div_round(before * F.col("gross"), "prior_gross", 2).alias("_at_price"),
    )
    effects = {
        "volume_effect": F.col("_at_volume") - before,
        "price_effect": F.col("_at_price") - F.col("_at_volume"),
        "deduction_effect": now - F.col("_at_price"),
    }
    return rows.select(
        "brand_id", "country_id", "quarter_start", "prior_net_revenue", "net_revenue", "change",
        *[F.when(F.col("_compared"), effect).otherwise(0).cast(MONEY_SUM).alias(name) for name, effect in effects.items()],
        F.when(F.col("_compared"), 0).otherwise(F.col("change")).cast(MONEY_SUM).alias("start_stop_effect"),
    )


def match_reported_figures(components: DataFrame, reported: DataFrame, tolerance: Decimal) -> DataFrame:
    """Which team's definition of net revenue a brand's reported figures follow.

    ``components`` are sale components with the claims and returns of their month;
    ``reported`` has ``brand_id``, ``country_id``, ``sale_month`` and ``reported``.
    A positive reported figure matches a definition that is within ``tolerance`` of it.
    The definition with most matches is ``best``; equally good ones all are.
    """
    cell = ["brand_id", "country_id", "sale_month"]
    figures = {**rebate_netting_figures(), **chargeback_timing_figures(), **returns_allocation_figures()}
    cells = components.groupBy(*cell).agg(*[F.sum(figures[f]).cast(MONEY_SUM).alias(name) for name, f in DEFINITIONS.items()])
    pairs = reported.where("reported > 0").join(cells, cell).where(F.coalesce(*DEFINITIONS).isNotNull())
    near = {name: F.abs(F.col(name) - F.col("reported")) <= F.lit(tolerance) * F.col("reported") for name in DEFINITIONS}
    brands = pairs.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("compared"), *[F.count(F.when(same, 1)).alias(name) for name, same in near.items()]
    )
    most = F.greatest(*DEFINITIONS)
    results = [
        F.struct(F.lit(n).alias("definition"), "compared", F.col(n).alias("matched"), ((F.col(n) > 0) & (F.col(n) == most)).alias("best"))
        for n in DEFINITIONS
    ]
    return brands.select("brand_id", F.explode(F.array(*results)).alias("result")).select("brand_id", "result.*")
