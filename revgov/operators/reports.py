"""Dashboard queries over the governed and divergence reports.

Each query keeps the rows of a chosen set of brand names, by default all, and returns a lazy
DataFrame; the caller decides whether to collect it. Brand names compare
exactly (case, accents and spaces matter) and are never spliced into SQL
text, so names with quotes match literally. A selection is either a Python
list or a one-column DataFrame of names; one with very many names is joined.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.functions import div_round, month_text, round_money, to_double
from revgov.operators.divergence import SCENARIO_SPREADS
from revgov.operators.sizing import broadcast_if_small

#: Brand names as a list or a one-column table; None stands for all names.
BrandSelection = Sequence[str] | DataFrame | None

#: Up to this many names of a table become a filter that scans can use to skip data.
FILTERED_NAMES = 1000

# What table selections were turned into, for as long as the selection object
# lives, so a job that filters twice by one selection reads it once.
_RESOLVED: "weakref.WeakKeyDictionary[DataFrame, list[str] | DataFrame]" = weakref.WeakKeyDictionary()


def _resolved(brands: DataFrame) -> list[str] | DataFrame:
    """A table of names as a list, or if it has too many, as distinct ``_picked_brand``."""
    if brands not in _RESOLVED:
        names = brands.select(F.col(brands.columns[0]).alias("_picked_brand")).where(F.col("_picked_brand").isNotNull()).distinct()
        few = names.limit(FILTERED_NAMES + 1).collect()
        _RESOLVED[brands] = [row[0] for row in few] if len(few) <= FILTERED_NAMES else broadcast_if_small(names)
    return _RESOLVED[brands]


def filter_brands(rows: DataFrame, brands: BrandSelection) -> DataFrame:
    """Rows whose ``brand_name`` is in the selection; an empty one keeps nothing.

    NULL names never match, not even a selection of all names. Repeated rows are kept.
    """
    if brands is None:
        return rows.where(F.col("brand_name").isNotNull())
    if isinstance(brands, DataFrame):
        brands = _resolved(brands)
    if isinstance(brands, DataFrame):
        return rows.join(brands, rows["brand_name"] == brands["_picked_brand"], "left_semi")
    names = [n for n in brands if n is not None]
    if not names:
        return rows.where(F.lit(False))
    return rows.where(F.col("brand_name").isin(names))


def report_order() -> list[Column]:
    """Month, brand, country ascending, NULLs last, as dashboards read.

    ``sale_id`` breaks ties, so the range partitioning of a global sort can
    split one very large month-brand-country group across tasks.
    """
    return [
        F.asc_nulls_last("sale_month"), F.asc_nulls_last("brand_id"), F.asc_nulls_last("country_id"),
        F.asc_nulls_last("sale_id"),
    ]


def sort_report(report: DataFrame) -> DataFrame:
    """The governed report ordered by month, brand id and country, NULLs last."""
    return report.orderBy(*report_order())


def _detail_order() -> list[Column]:
    # Details sort on the brand name; country breaks ties between markets and
    # the sale id lets a global sort split a hot group.
    return [
        F.asc_nulls_last("sale_month"), F.asc_nulls_last("brand_name"), F.asc_nulls_last("country_id"),
        F.asc_nulls_last("sale_id"),
    ]


def _detail(rows: DataFrame, brands: BrandSelection, columns: list[Column]) -> DataFrame:
    kept = filter_brands(rows, brands)
    lead = [F.col("brand_name"), F.col("country_id"), month_text("sale_month").alias("month")]
    return kept.orderBy(*_detail_order()).select(*lead, *columns)


def detail_rebate_netting(divergence: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """The four team figures and governed net, whole units, with the spread."""
    return _detail(divergence, brands, [
        round_money("s1_team_a_no_rebates").alias("team_a_no_deductions"),
        round_money("s1_team_b_govt_only").alias("team_b_govt_rebate"),
        round_money("s1_team_c_govt_and_commercial").alias("team_c_govt_commercial"),
        round_money("s1_team_d_all_deductions").alias("team_d_all_deductions"),
        round_money("governed_net_revenue").alias("governed_net_revenue"),
        F.col("s1_variance_pct").alias("variance_pct"),
    ])


def detail_chargeback_timing(divergence: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """Accrual-basis, cash-basis and governed net, whole units, with the spread."""
    return _detail(divergence, brands, [
        round_money("s2_accrual_basis").alias("accrual_basis"),
        round_money("s2_cash_basis").alias("cash_basis"),
        round_money("governed_net_revenue").alias("governed_net_revenue"),
        F.col("s2_variance_pct").alias("variance_pct"),
    ])


def detail_sellthrough(divergence: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """Ship-in, sell-through and governed units, with the spread."""
    return _detail(divergence, brands, [
        F.col("s3_ship_in_units").alias("ship_in_units"),
        F.col("s3_sellthrough_units").alias("sellthrough_units"),
        F.col("governed_units_sold").alias("governed_units"),
        F.col("s3_variance_pct").alias("variance_pct"),
    ])


def detail_returns_allocation(divergence: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """Booking-month, return-month and governed net, whole units, with the spread."""
    return _detail(divergence, brands, [
        round_money("s4_returns_on_booking_month").alias("booking_month_net"),
        round_money("s4_returns_on_return_month").alias("return_month_net"),
        round_money("governed_net_revenue").alias("governed_net_revenue"),
        F.col("s4_variance_pct").alias("variance_pct"),
    ])


def detail_market_share(divergence: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """The three rival shares, the governed share and the spread in points."""
    return _detail(divergence, brands, [
        F.col("s5_market_share_sub_class").alias("share_sub_class"),
        F.col("s5_market_share_branded_only").alias("share_branded_class"),
        F.col("s5_market_share_total_class").alias("share_total_class"),
        F.col("governed_market_share_pct").alias("governed_share"),
        F.col("s5_market_share_spread_pp").alias("spread_pp"),
    ])


def governed_share_detail(report: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """Units sold, sub-class market denominator and governed share per sale."""
    return _detail(report, brands, [
        F.col("units_sold_ship_in").alias("units_sold"),
        F.col("market_denominator_units"),
        F.col("market_share_pct"),
    ])


def governed_revenue_detail(report: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """Gross, the four deductions, net and margin per sale, as the report stores them."""
    return _detail(report, brands, [
        F.col("gross_revenue"),
        F.col("govt_rebate_deduction"),
        F.col("commercial_rebate_deduction"),
        F.col("chargeback_deduction"),
        F.col("returns_deduction"),
        F.col("net_revenue"),
        F.col("net_revenue_margin_pct").alias("margin_pct"),
    ])


def distinct_brands(fact: DataFrame) -> DataFrame:
    """Distinct brand names of the fact in code-point order, NULL last."""
    return fact.select("brand_name").distinct().orderBy(F.asc_nulls_last("brand_name"))


def _exact_mean(column: str, scale: int, places: int) -> Column:
    """Mean of a presented double with ``scale`` decimals, rounded to ``places``."""
    exact = F.col(column).cast(f"decimal(20,{scale})")
    return div_round(F.sum(exact), F.count(exact), places)


def brand_summary(report: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """Per brand: gross and net in millions, mean margin, units and mean share.

    Sums use the report's rounded figures; means are unweighted means of the
    report's percentages, NULLs skipped. There is no year filter.
    """
    kept = filter_brands(report, brands)
    summary = kept.groupBy("brand_name").agg(
        to_double(div_round(F.sum("gross_revenue"), F.lit(1_000_000), 2)).alias("gross_revenue_millions"),
        to_double(div_round(F.sum("net_revenue"), F.lit(1_000_000), 2)).alias("net_revenue_millions"),
        to_double(_exact_mean("net_revenue_margin_pct", 1, 1)).alias("avg_margin_pct"),
        F.sum("units_sold_ship_in").alias("total_units_sold"),
        to_double(_exact_mean("market_share_pct", 2, 1)).alias("avg_market_share_pct"),
    )
    return summary.orderBy(F.asc_nulls_last("brand_name"))


def divergence_kpis(divergence: DataFrame, brands: BrandSelection = None) -> DataFrame:
    """One row per scenario: mean and largest spread, brands and countries involved.

    Means are exact means of the non-NULL spreads rounded to 1 place; both
    figures are NULL when no spread is known, and an empty selection gives
    NULL, NULL, 0, 0 for every scenario.
    """
    kept = filter_brands(divergence, brands)
    # First one row per brand and country with each scenario's sum, count and
    # maximum (partial aggregation keeps a hot brand cheap); the exact distinct
    # counts then expand only this small table, not every kept row.
    partial = []
    for i, column in enumerate(SCENARIO_SPREADS.values()):
        exact = F.col(column).cast("decimal(20,1)")
        partial += [F.sum(exact).alias(f"_sum{i}"), F.count(exact).alias(f"_n{i}"), F.max(exact).alias(f"_max{i}")]
    per_cell = kept.groupBy("brand_id", "country_id").agg(*partial)
    aggs = []
    for i in range(len(SCENARIO_SPREADS)):
        aggs.append(div_round(F.sum(f"_sum{i}"), F.sum(f"_n{i}"), 1).alias(f"_avg{i}"))
        aggs.append(F.max(f"_max{i}").alias(f"_max{i}"))
    aggs.append(F.count_distinct("brand_id").alias("brand_count"))
    aggs.append(F.count_distinct("country_id").alias("country_count"))
    totals = per_cell.agg(*aggs)
    per_scenario = F.explode(
        F.array(*[
            F.struct(
                F.lit(name).alias("scenario"),
                F.col(f"_avg{i}").alias("avg_variance"),
                F.col(f"_max{i}").alias("max_variance"),
            )
            for i, name in enumerate(SCENARIO_SPREADS)
        ])
    ).alias("s")
    return totals.select(per_scenario, "brand_count", "country_count").select(
        F.col("s.scenario").alias("scenario"),
        to_double("s.avg_variance").alias("avg_variance"),
        to_double("s.max_variance").alias("max_variance"),
        "brand_count",
        "country_count",
    )


# Waterfall steps: (order, name, fact column, sign of the step).
WATERFALL_STEPS = (
    (1, "gross_revenue", "gross_revenue", 1),
    (2, "government_rebates", "govt_rebate_amount", -1),
    (3, "commercial_rebates", "commercial_rebate_amount", -1),
    (4, "chargebacks", "chargeback_accrued", -1),
    (5, "returns", "returns_on_booking_month", -1),
)


def gross_to_net_waterfall(fact: DataFrame) -> DataFrame:
    """Gross-to-net bridge per brand and month, one row per step.

    Steps run from gross revenue through each deduction (negative amounts) to
    net revenue; ``running_total`` is what remains after the step, so the
    last two steps agree. Figures are those of the governed fact, in which a sale
    counts once for each of its rebate rows. Sales with unknown gross revenue
    have no governed net revenue and are left out, so every bridge balances.
    """
    known = fact.where(F.col("gross_revenue").isNotNull())
    sums = known.groupBy("brand_id", "sale_month").agg(
        *[F.sum(column).cast("decimal(38,2)").alias(f"_s{order}") for order, _, column, _ in WATERFALL_STEPS],
        F.sum("net_revenue").cast("decimal(38,2)").alias("_net"),
    )
    steps, running = [], None
    for order, name, _, sign in WATERFALL_STEPS:
        amount = F.col(f"_s{order}") if sign > 0 else -F.col(f"_s{order}")
        running = amount if running is None else running + amount
        steps.append(F.struct(
            F.lit(order).alias("step_order"), F.lit(name).alias("step"),
            amount.cast("decimal(38,2)").alias("amount"), running.cast("decimal(38,2)").alias("running_total"),
        ))
    steps.append(F.struct(
        F.lit(len(WATERFALL_STEPS) + 1).alias("step_order"), F.lit("net_revenue").alias("step"),
        F.col("_net").alias("amount"), F.col("_net").alias("running_total"),
    ))
    return sums.select("brand_id", "sale_month", F.explode(F.array(*steps)).alias("w")).select(
        "brand_id", "sale_month", "w.step_order", "w.step", "w.amount", "w.running_total"
    )


def divergence_by_brand(divergence: DataFrame) -> DataFrame:
    """Per brand and scenario: mean and largest spread, and sales with a spread.

    A sale counts once, with its largest spread, however many rows it has. Means
    are exact means of the known spreads, rounded half away from zero to 1
    place; NULL when a brand has no known spread for the scenario.
    """
    spreads = [F.max(column).alias(column) for column in SCENARIO_SPREADS.values()]
    sales = divergence.groupBy("brand_id", "sale_id").agg(F.max("brand_name").alias("brand_name"), *spreads)
    aggs = []
    for i, column in enumerate(SCENARIO_SPREADS.values()):
        exact = F.col(column).cast("decimal(20,1)")
        aggs += [
            div_round(F.sum(exact), F.count(exact), 1).alias(f"_avg{i}"),
            F.max(exact).alias(f"_max{i}"),
            F.count(exact).alias(f"_n{i}"),
        ]
    per_brand = sales.groupBy("brand_id").agg(F.max("brand_name").alias("brand_name"), *aggs)
    scenarios = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("scenario"), F.col(f"_avg{i}").alias("avg"), F.col(f"_max{i}").alias("max"),
            F.col(f"_n{i}").alias("n"),
        )
        for i, name in enumerate(SCENARIO_SPREADS)
    ])).alias("s")
    return per_brand.select("brand_id", "brand_name", scenarios).select(
        "brand_id", "brand_name", F.col("s.scenario").alias("scenario"),
        to_double("s.avg").alias("avg_variance"), to_double("s.max").alias("max_variance"),
        F.col("s.n").alias("sales_with_spread"),
    )
