"""Named queries: each takes a Spark session and an input folder.

An input folder holds the raw tables as ``<name>.parquet``. Every query
reads whole tables and returns a DataFrame. Queries that store tables write
to their own folder under :func:`revgov.plans.storage.warehouse_root` and
return what they read back; incremental and streaming runs start from a
fresh state folder on every call. Dashboard and metric queries read published
tables, which are built when there are none or the raw tables have changed.
They cover all named brands; only ``filter_brands`` picks those of the first
therapeutic class in name order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.operators import accounting, aggregates, checks, dimensions, divergence, governed, joins
from revgov.operators import closing, comparisons, corrections, publishing, reports, staging
from revgov.plans import build, refresh
from revgov.plans.dashboard import Marts
from revgov.plans.storage import job_dir, store
from revgov.sources import catalog
from revgov.sources.ledger import load_ledger as read_ledger
from revgov.sources.tables import RawTables, scan_raw_table as scan_table, table_path
from revgov import streaming

CHARGEBACK_LAG_MONTHS = 2
RECONCILE_TOLERANCE = Decimal("0.02")


def _tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def first_class_brands(brand_lookup: DataFrame) -> DataFrame:
    """Brand names of the first therapeutic class in name order (a dashboard pick)."""
    first = brand_lookup.agg(F.min("therapeutic_class").alias("_first_class"))
    return brand_lookup.join(
        first, brand_lookup["therapeutic_class"] == first["_first_class"], "left_semi"
    ).select("brand_name")


def _ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(source_dir, "finance_gl"))


def _report(t: RawTables) -> DataFrame:
    return governed.governed_report(build.fact(t), t.country_lookup)


def _marts(spark: SparkSession, source_dir: str) -> Marts:
    return Marts.up_to_date(_tables(spark, source_dir), job_dir(spark, source_dir, "marts"))


# Scans, sources and sinks ------------------------------------------------


def scan_raw_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest raw feed, chargeback claims, read with its declared schema."""
    return scan_table(spark, table_path(source_dir, "raw_chargebacks_actual"), "raw_chargebacks_actual")


def load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger typed and stored as the seed table, read back."""
    path = f"{job_dir(spark, source_dir, 'load_ledger')}/seeds/seed_finance_gl"
    return store(_ledger(spark, source_dir), path)


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the seven staging views and count their rows."""
    return catalog.publish_views(spark, _tables(spark, source_dir))


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish every layer, with views in a catalog database; stored row counts per table."""
    root = job_dir(spark, source_dir, "publish_marts")
    database = "revgov_marts_" + root.rstrip("/").split("/")[-2]
    return build.publish_marts(spark, source_dir, root, database=database)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the twelve input tables."""
    t = _tables(spark, source_dir)
    names = [
        "raw_sales", "raw_rebates_govt", "raw_rebates_commercial", "raw_chargebacks_accrual",
        "raw_chargebacks_actual", "raw_distributor_sellthrough", "raw_returns", "raw_market_units",
        "finance_gl", "brand_lookup", "country_lookup", "contract_terms",
    ]
    return catalog.table_row_counts({n: t.get(n) for n in names})


# Staging ---------------------------------------------------------------------


def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales with total units shipped (paid + free), one row per raw row."""
    return staging.stg_sales(_tables(spark, source_dir).sales)


def stg_rebates_govt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged government rebates: amount and contract rate per rebate row."""
    return staging.stg_rebates_govt(_tables(spark, source_dir).rebates_govt)


def stg_rebates_commercial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged commercial rebates: amount and contract rate per rebate row."""
    return staging.stg_rebates_commercial(_tables(spark, source_dir).rebates_commercial)


def stg_chargebacks_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged chargeback accruals, estimated in each sale's month."""
    return staging.stg_chargebacks_accrual(_tables(spark, source_dir).chargebacks_accrual)


def stg_chargebacks_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged distributor claims with sale month, receipt month and reported variance."""
    return staging.stg_chargebacks_actual(_tables(spark, source_dir).chargebacks_actual)


def stg_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged returns with booking (original sale) month and return month."""
    return staging.stg_returns(_tables(spark, source_dir).returns)


def stg_sellthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged distributor movements with the sell-through rate (sold / shipped)."""
    return staging.stg_sellthrough(_tables(spark, source_dir).sellthrough)


# Dimensions ------------------------------------------------------------------


def dim_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands seen in sales, decoded from the brand master (unknown brands keep NULL attributes)."""
    t = _tables(spark, source_dir)
    return dimensions.dim_brands(t.sales, t.brand_lookup)


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries seen in sales, with name, currency and region (ids compared exactly)."""
    t = _tables(spark, source_dir)
    return dimensions.dim_countries(t.sales, t.country_lookup)


def dim_market_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market panel with its total-class and branded-class denominator flags."""
    return dimensions.dim_market_class(_tables(spark, source_dir).market_units)


# Aggregations ----------------------------------------------------------------


def returns_by_booking_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return value and units per sale id: the governed booking-month allocation."""
    return aggregates.returns_by_booking_month(_tables(spark, source_dir).returns)


def returns_by_return_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return value per brand, country and return month: the rival allocation."""
    return aggregates.returns_by_return_month(_tables(spark, source_dir).returns)


def chargebacks_by_receipt_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per brand, country and receipt month: the cash-basis timing."""
    return aggregates.chargebacks_by_receipt_month(_tables(spark, source_dir).chargebacks_actual)


def market_sub_class_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All and branded market units per class, sub-class, country and month."""
    return aggregates.market_sub_class_totals(_tables(spark, source_dir).market_units)


def market_class_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All and branded market units per class, country and month, across sub-classes."""
    return aggregates.market_class_totals(_tables(spark, source_dir).market_units)


def net_revenue_by_ledger_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Governed net revenue per brand, country and month, the ledger's grain."""
    return aggregates.net_revenue_by_ledger_grain(build.fact(_tables(spark, source_dir)))


def distinct_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct brand names of the fact, sorted, NULL last, for brand pickers."""
    return reports.distinct_brands(build.fact(_tables(spark, source_dir)))


def divergence_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scenario, mean and largest spread and brands and countries involved, over all named brands."""
    return reports.divergence_kpis(_marts(spark, source_dir).divergence)


def brand_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per brand: gross and net in millions, mean margin, units and mean share."""
    return reports.brand_summary(_marts(spark, source_dir).governed)


def gross_to_net_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross-to-net bridge steps per brand and month."""
    return reports.gross_to_net_waterfall(build.fact(_tables(spark, source_dir)))


def divergence_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and largest spread of every scenario, per brand."""
    t = _tables(spark, source_dir)
    return reports.divergence_by_brand(build.sale_spreads(build.fact(t), t))


def chargeback_claim_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per country by sale-to-receipt lag and receipt-to-load delay."""
    return accounting.chargeback_claim_lag(_tables(spark, source_dir).chargebacks_actual)


# Joins -----------------------------------------------------------------------


def join_sale_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with its rebates, accrual, booking-month returns and sell-through."""
    t = _tables(spark, source_dir)
    return joins.join_sale_components(
        t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.returns, t.sellthrough
    )


def join_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with brand and country attributes; unknown ids keep their sale."""
    t = _tables(spark, source_dir)
    return joins.join_dimensions(t.sales, t.brand_lookup, t.country_lookup)


def join_event_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the claims received and returns come back in its cell's month."""
    t = _tables(spark, source_dir)
    return joins.join_event_period(
        t.sales,
        aggregates.chargebacks_by_receipt_month(t.chargebacks_actual),
        aggregates.returns_by_return_month(t.returns),
    )


def join_market_denominators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with sub-class and whole-class market denominators."""
    t = _tables(spark, source_dir)
    return joins.join_market_denominators(
        t.sales,
        t.brand_lookup,
        aggregates.market_sub_class_totals(t.market_units),
        aggregates.market_class_totals(t.market_units),
    )


def join_governed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale paired with every fact row of its sale id, with the governed figures."""
    t = _tables(spark, source_dir)
    return joins.join_governed_values(t.sales.select("sale_id"), build.fact(t))


def join_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Governed net revenue beside the ledger per cell, with the relative variance."""
    t = _tables(spark, source_dir)
    return joins.join_ledger(aggregates.net_revenue_by_ledger_grain(build.fact(t)), _ledger(spark, source_dir))


# Governed measures and tables -------------------------------------------------


def gross_to_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total deductions and net revenue per sale-component row."""
    return governed.gross_to_net(build.components(_tables(spark, source_dir)))


def governed_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid units, free samples, sell-through (falls back to paid) and returned units per sale."""
    return governed.governed_units(build.components(_tables(spark, source_dir)))


def market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid units as a share of the sub-class and branded sub-class market, per sale."""
    t = _tables(spark, source_dir)
    rows = joins.attach_market_denominators(
        joins.attach_brand_attributes(t.sales, t.brand_lookup),
        sub_class_totals=aggregates.market_sub_class_totals(t.market_units),
    )
    return governed.market_share(rows)


def net_revenue_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue as a percentage of gross, to 2 places, per sale."""
    return governed.net_revenue_margin(governed.gross_to_net(build.components(_tables(spark, source_dir))))


def fct_brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the governed fact, store it fully replaced, and read it back."""
    path = f"{job_dir(spark, source_dir, 'fct_brand_revenue')}/facts/fct_brand_revenue"
    return build.store_fact(_tables(spark, source_dir), path).select(governed.FACT_COLUMNS)


def rpt_governed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the governed report, store it sorted and fully replaced, read it back."""
    t = _tables(spark, source_dir)
    path = f"{job_dir(spark, source_dir, 'rpt_governed_revenue')}/reports/rpt_governed_revenue"
    return store(reports.sort_report(_report(t)), path)


def rpt_metric_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the divergence report from a stored fact; store it and read it back."""
    t = _tables(spark, source_dir)
    root = job_dir(spark, source_dir, "rpt_metric_divergence")
    stored_fact = build.store_fact(t, f"{root}/facts/fct_brand_revenue")
    return store(build.divergence_report(stored_fact, t), f"{root}/reports/rpt_metric_divergence")


# Divergence scenarios --------------------------------------------------------


def divergence_rebate_netting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario 1: net revenue as four teams deduct it, and the spread."""
    return divergence.divergence_rebate_netting(build.components(_tables(spark, source_dir)))


def divergence_chargeback_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario 2: accrual-basis against cash-basis net revenue, and the spread."""
    t = _tables(spark, source_dir)
    return divergence.divergence_chargeback_timing(build.with_event_period(build.components(t), t))


def divergence_sellthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario 3: units shipped in against units sold through, and the spread."""
    return divergence.divergence_sellthrough(build.components(_tables(spark, source_dir)))


def divergence_returns_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario 4: returns on the booking month against the return month."""
    t = _tables(spark, source_dir)
    return divergence.divergence_returns_allocation(build.with_event_period(build.components(t), t))


def divergence_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario 5: shares over three market denominators, and the spread in points."""
    t = _tables(spark, source_dir)
    rows = joins.attach_market_denominators(
        joins.attach_brand_attributes(t.sales, t.brand_lookup),
        sub_class_totals=aggregates.market_sub_class_totals(t.market_units),
        class_totals=aggregates.market_class_totals(t.market_units),
    )
    return divergence.divergence_market_share(rows)


# Named metrics ---------------------------------------------------------------


def _metric(spark: SparkSession, source_dir: str, names, group_by, grain) -> DataFrame:
    return _marts(spark, source_dir).metrics(names, group_by, grain)


def query_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, net, deductions and units by therapeutic class and quarter."""
    return _metric(
        spark, source_dir, ["revenue_gross", "net_revenue", "total_deductions", "units_sold"],
        ["therapeutic_class"], "quarter",
    )


def metric_revenue_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric revenue_gross by country and year."""
    return _metric(spark, source_dir, ["revenue_gross"], ["country_id"], "year")


def metric_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric net_revenue by brand and month, the headline governed metric."""
    return _metric(spark, source_dir, ["net_revenue"], ["brand_id"], "month")


def metric_total_deductions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric total_deductions by therapeutic class and quarter."""
    return _metric(spark, source_dir, ["total_deductions"], ["therapeutic_class"], "quarter")


def metric_units_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric units_sold by brand name and month."""
    return _metric(spark, source_dir, ["units_sold"], ["brand_name"], "month")


def metric_market_denominator_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric market_denominator_units by brand and month."""
    return _metric(spark, source_dir, ["market_denominator_units"], ["brand_id"], "month")


def metric_return_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric return_units by sub-class and year."""
    return _metric(spark, source_dir, ["return_units"], ["sub_class"], "year")


def metric_free_sample_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named metric free_sample_units over all sales and months (one row)."""
    return _metric(spark, source_dir, ["free_sample_units"], [], None)


def metric_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratio metrics market_share_pct and net_revenue_per_unit by brand and month."""
    return _metric(spark, source_dir, ["market_share_pct", "net_revenue_per_unit"], ["brand_id"], "month")


# Dashboard queries -------------------------------------------------------------


def filter_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Governed report rows of the picked brand names, all columns unchanged."""
    picked = first_class_brands(_tables(spark, source_dir).brand_lookup)
    return reports.filter_brands(_marts(spark, source_dir).governed, picked)


def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The governed report ordered by month, brand id and country, NULLs last."""
    return reports.sort_report(_report(_tables(spark, source_dir)))


def detail_rebate_netting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-sale rebate-netting detail, in reading order."""
    return reports.detail_rebate_netting(_marts(spark, source_dir).divergence)


def detail_chargeback_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-sale chargeback-timing detail, in reading order."""
    return reports.detail_chargeback_timing(_marts(spark, source_dir).divergence)


def detail_sellthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-sale ship-in against sell-through detail, in reading order."""
    return reports.detail_sellthrough(_marts(spark, source_dir).divergence)


def detail_returns_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-sale return-dating detail, in reading order."""
    return reports.detail_returns_allocation(_marts(spark, source_dir).divergence)


def detail_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-sale market-share detail, in reading order."""
    return reports.detail_market_share(_marts(spark, source_dir).divergence)


def governed_share_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, sub-class denominator and governed share per sale of a named brand."""
    return reports.governed_share_detail(_marts(spark, source_dir).governed)


def governed_revenue_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, deductions, net and margin per sale of a named brand, as reported."""
    return reports.governed_revenue_detail(_marts(spark, source_dir).governed)


# Data checks -------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a NULL in any of the eight required columns, one row per NULL."""
    return checks.check_not_null(build.fact(_tables(spark, source_dir)))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids found on more than one fact row, with their row counts."""
    return checks.check_unique(build.fact(_tables(spark, source_dir)))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact brand and country ids missing from their masters, with row counts."""
    t = _tables(spark, source_dir)
    return checks.check_accepted_values(
        build.fact(t),
        {"brand_id": t.brand_lookup.select("brand_id"), "country_id": t.country_lookup.select("country_id")},
    )


def reconcile_with_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells whose governed net revenue is more than 2% off a positive ledger figure."""
    t = _tables(spark, source_dir)
    return checks.reconcile_with_ledger(build.fact(t), _ledger(spark, source_dir), RECONCILE_TOLERANCE)


def ledger_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells that the ledger reconciliation cannot compare, with the reason."""
    return checks.ledger_coverage_gaps(build.fact(_tables(spark, source_dir)), _ledger(spark, source_dir))


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the fact first, run the twelve checks on it, and log
    the overall result (a warning naming each failing check)."""
    t = _tables(spark, source_dir)
    stored_fact = build.store_fact(t, f"{job_dir(spark, source_dir, 'check_suite')}/facts/fct_brand_revenue")
    suite = checks.check_suite(
        stored_fact,
        t.brand_lookup.select("brand_id"),
        t.country_lookup.select("country_id"),
        _ledger(spark, source_dir),
        RECONCILE_TOLERANCE,
    )
    result, _passed = checks.run_check_suite(suite)
    return result


# Published tables and the period close -------------------------------------------


def publish_certified_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish fact rows that pass every check and quarantine the others, with the checks they fail."""
    t = _tables(spark, source_dir)
    published, quarantined = build.publish_certified(
        t, _ledger(spark, source_dir), job_dir(spark, source_dir, "publish_certified_revenue"), RECONCILE_TOLERANCE
    )
    columns = ["sale_id", "brand_id", "country_id", "sale_month", "net_revenue"]
    return published.select(*columns, F.lit("").alias("failed_checks"), F.lit(True).alias("certified")).unionByName(
        quarantined.select(*columns, "failed_checks", F.lit(False).alias("certified"))
    )


def dashboard_from_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact and reports once and answer all scenario pages from them, for every brand."""
    marts = Marts.build(_tables(spark, source_dir), job_dir(spark, source_dir, "dashboard_from_marts"))
    return marts.overview()


def publish_metric_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the governed metrics by product level, country and period, fully replaced."""
    path = f"{job_dir(spark, source_dir, 'publish_metric_rollups')}/metrics/rollups"
    return store(publishing.metric_rollups(build.fact(_tables(spark, source_dir))), path)


def explain_ledger_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ledger break over 2% with the deductions that the feeds lack, from a stored fact."""
    t = _tables(spark, source_dir)
    root = job_dir(spark, source_dir, "explain_ledger_breaks")
    fact = store(build.fact(t), f"{root}/facts/fct_brand_revenue")
    breaks = store(checks.reconcile_with_ledger(fact, _ledger(spark, source_dir), RECONCILE_TOLERANCE), f"{root}/breaks")
    return closing.explain_ledger_breaks(
        breaks, fact, t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.contract_terms, RECONCILE_TOLERANCE
    )


def period_close_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per country and sale month as known at each later month end."""
    t = _tables(spark, source_dir)
    return closing.period_close_restatements(build.components(t, t.returns.where(F.lit(False))), t.returns)


def chargeback_reserve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued chargebacks against claims received and still expected, per country and month."""
    t = _tables(spark, source_dir)
    return closing.chargeback_reserve(t.chargebacks_accrual, t.chargebacks_actual)


def demand_signal_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which shipments and pharmacy sales of a brand moved in opposite directions."""
    return closing.demand_signal_conflicts(_tables(spark, source_dir).sellthrough)


def expected_final_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each country's months will end, seen from the latest sale month."""
    t = _tables(spark, source_dir)
    valued = t.sales.agg(F.max("sale_month")).first()[0]
    returns = t.returns.where(F.col("return_month") <= F.lit(valued).cast("date"))
    missing = closing.missing_deductions(t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.contract_terms)
    return closing.expected_final_net_revenue(build.components(t, returns), missing, returns, valued)


# Corrections and comparisons ------------------------------------------------------


def validate_chargeback_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the claims fit to pay apart from those held back; both, with the reasons."""
    t = _tables(spark, source_dir)
    claims = corrections.validate_chargeback_claims(t.chargebacks_actual, t.sales, t.chargebacks_accrual)
    root = job_dir(spark, source_dir, "validate_chargeback_claims")
    return build.store_apart(claims, F.col("problems") == "", root, ("payable", "held_back"))


def repair_repeated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sales that count once apart from those whose rows disagree; both, with the conflicts."""
    t = _tables(spark, source_dir)
    repaired = corrections.repair_repeated_sales(
        t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.returns, t.sellthrough
    )
    root = job_dir(spark, source_dir, "repair_repeated_sales")
    return build.store_apart(repaired, F.col("conflicts") == "", root, ("repaired", "conflicting"))


def competitor_share_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Molecules' shares of their sub-class market per country and quarter, against a year earlier."""
    return comparisons.competitor_share_shift(_tables(spark, source_dir).market_units)


def revenue_change_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in net revenue on a year earlier by volume, price and deductions, from stored quarters."""
    quarters = comparisons.quarterly_revenue(build.components(_tables(spark, source_dir)))
    path = f"{job_dir(spark, source_dir, 'revenue_change_bridge')}/quarters"
    return comparisons.revenue_change_bridge(store(quarters, path))


def match_reported_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which team's definition of net revenue the finance ledger follows, per brand."""
    t = _tables(spark, source_dir)
    ledger = _ledger(spark, source_dir).select(
        "brand_id", "country_id", F.col("gl_month").alias("sale_month"), F.col("gl_net_revenue").alias("reported")
    )
    return comparisons.match_reported_figures(build.with_event_period(build.components(t), t), ledger, RECONCILE_TOLERANCE)


# Accounting rules --------------------------------------------------------------


def value_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and returns valued at the brand's list price, with their sale key."""
    t = _tables(spark, source_dir)
    return accounting.value_units(t.sales, t.returns, t.contract_terms)


def accrue_deductions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Government, commercial and chargeback accruals from gross and contract rates."""
    t = _tables(spark, source_dir)
    return accounting.accrue_deductions(t.sales, t.contract_terms)


def post_with_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accrual posted two months after its sale month."""
    return accounting.post_with_lag(_tables(spark, source_dir).chargebacks_accrual, CHARGEBACK_LAG_MONTHS)


def accrual_true_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims received per accrued sale against the amount accrued."""
    t = _tables(spark, source_dir)
    return accounting.accrual_true_up(t.chargebacks_accrual, t.chargebacks_actual)


def inventory_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributor stock rolled forward per brand and country from an opening of zero."""
    return accounting.inventory_rollforward(_tables(spark, source_dir).sellthrough)


def rebate_rate_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked deduction rates against contract rates, per brand and month."""
    t = _tables(spark, source_dir)
    return accounting.rebate_rate_drift(
        t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.contract_terms
    )


def ledger_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the finance extract as CSV with a header and read it back typed."""
    extract = accounting.ledger_extract(build.fact(_tables(spark, source_dir)))
    path = f"{job_dir(spark, source_dir, 'ledger_extract')}/extracts/ledger_extract"
    # Ids are kept exactly as stored, so white space must survive the file.
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    extract.write.mode("overwrite").options(header=True, dateFormat="yyyy-MM-dd", **keep_spaces).csv(path)
    schema = (
        "brand_id string, country_id string, gl_month date, "
        "gl_gross_revenue decimal(38,2), gl_net_revenue decimal(38,2)"
    )
    return spark.read.options(header=True, mode="FAILFAST", **keep_spaces).schema(schema).csv(path)


# Incremental and streaming -----------------------------------------------------


def _cutoffs(events: DataFrame) -> list[dt.datetime]:
    """Three growing cut-offs ending at the latest load time of the feed."""
    latest = events.agg(F.max("loaded_at")).first()[0]
    if latest is None:
        return []
    return [latest - dt.timedelta(days=365), latest - dt.timedelta(days=90), latest]


def refresh_fact_late_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the late-returns refresh at growing cut-offs up to the latest load."""
    t = _tables(spark, source_dir)
    store_dir = job_dir(spark, source_dir, "refresh_fact_late_returns", fresh=True)
    result = None
    for cutoff in _cutoffs(t.returns) or [dt.datetime(1970, 1, 1)]:
        result = refresh.refresh_fact_late_returns(spark, source_dir, store_dir, cutoff)
    return result


def refresh_chargeback_timing_late_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the late-claims refresh at growing cut-offs up to the latest load."""
    t = _tables(spark, source_dir)
    store_dir = job_dir(spark, source_dir, "refresh_chargeback_timing_late_receipts", fresh=True)
    result = None
    for cutoff in _cutoffs(t.chargebacks_actual) or [dt.datetime(1970, 1, 1)]:
        result = refresh.refresh_chargeback_timing_late_receipts(spark, source_dir, store_dir, cutoff)
    return result


def stream_chargebacks_by_receipt_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the claims table into cash-basis totals per receipt month; read them back."""
    root = job_dir(spark, source_dir, "stream_chargebacks_by_receipt_month", fresh=True)
    return streaming.stream_chargebacks_by_receipt_month(spark, source_dir, f"{root}/totals", f"{root}/checkpoint")


def stream_returns_by_return_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the returns table into totals per return month; read them back."""
    root = job_dir(spark, source_dir, "stream_returns_by_return_month", fresh=True)
    return streaming.stream_returns_by_return_month(spark, source_dir, f"{root}/totals", f"{root}/checkpoint")


def stream_stock_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream distributor movements into month-end stock balances; read them back."""
    root = job_dir(spark, source_dir, "stream_stock_balances", fresh=True)
    return streaming.stream_stock_balances(spark, source_dir, f"{root}/balances", f"{root}/checkpoint")
