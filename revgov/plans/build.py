"""The layered build: staging, dimensions, fact, reports and calendar.

Jobs build the fact once, store it, and derive both reports and the checks
from the stored copy, so the six per-sale joins run once per build.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.operators.aggregates import (
    chargebacks_by_receipt_month,
    market_class_totals,
    market_sub_class_totals,
    market_units_by_segment,
    returns_by_return_month,
)
from revgov.operators.dimensions import dim_brands, dim_countries, dim_market_class, time_spine
from revgov.operators.divergence import fact_as_components, metric_divergence, scenario_spreads
from revgov.operators.governed import build_fact, governed_report
from revgov.operators.joins import (
    EVENT_PERIOD_COLUMNS,
    GOVERNED_VALUES,
    REPEATS,
    attach_cell_totals,
    event_period_totals,
    attach_market_denominators,
    join_governed_values,
    sale_components,
)
from revgov.operators.publishing import failed_checks
from revgov.operators.reports import BrandSelection, filter_brands
from revgov.plans import versions
from revgov.plans.storage import store, store_by_brand
from revgov.sources.catalog import publish_views
from revgov.sources.ledger import load_ledger
from revgov.sources.tables import RawTables, table_path

log = logging.getLogger("revgov.build")

#: Raw tables that the fact and both reports are built from.
REPORT_INPUTS = (
    "raw_sales", "raw_rebates_govt", "raw_rebates_commercial", "raw_chargebacks_accrual", "raw_chargebacks_actual",
    "raw_returns", "raw_distributor_sellthrough", "raw_market_units", "brand_lookup", "country_lookup",
)

SPINE_START = dt.date(2024, 1, 1)
SPINE_END = dt.date(2025, 12, 31)


def components(t: RawTables, returns: DataFrame | None = None, **options) -> DataFrame:
    """Sale-component rows from the raw feeds (optionally other returns rows).

    ``options`` go to :func:`revgov.operators.joins.sale_components`.
    """
    return sale_components(
        t.sales,
        t.rebates_govt,
        t.rebates_commercial,
        t.chargebacks_accrual,
        t.returns if returns is None else returns,
        t.sellthrough,
        **options,
    )


def fact(t: RawTables, returns: DataFrame | None = None) -> DataFrame:
    """The governed fact over the raw feeds."""
    return build_fact(components(t, returns), t.brand_lookup, market_sub_class_totals(t.market_units))


def store_fact(t: RawTables, path: str, files: int | None = None, **options) -> DataFrame:
    """Build the governed fact and store it by brand name.

    Beside the fact's columns, ``sale_repeats`` marks rows of sales with several
    rows. Later jobs join or count only those. ``files`` and ``options`` are those of
    :func:`revgov.plans.storage.store_by_brand` and :func:`components`.
    """
    marked = build_fact(components(t, mark_repeats=True, **options), t.brand_lookup, market_sub_class_totals(t.market_units))
    return store_by_brand(marked, path, files)


def with_event_period(rows: DataFrame, t: RawTables, receipts: DataFrame | None = None) -> DataFrame:
    """Add ``chargeback_cash`` and ``returns_on_return_month`` to rows by cell."""
    claims = t.chargebacks_actual if receipts is None else receipts
    totals = event_period_totals(chargebacks_by_receipt_month(claims), returns_by_return_month(t.returns))
    return attach_cell_totals(rows, totals, "month", EVENT_PERIOD_COLUMNS)


def divergence_rows(fact_df: DataFrame, t: RawTables, brands: BrandSelection = None) -> DataFrame:
    """Fact rows as components with event-period, class and governed columns.

    Each row is paired with every fact row of its sale. In a stored fact, sales with
    one row are marked; such a row carries its governed values already, and only the
    rows of repeated sales are joined. The brands are chosen before that, so a
    request for a few of them handles only their rows; without ``brands`` all rows
    stay, also those without a brand name.
    """
    chosen = (lambda rows: rows) if brands is None else (lambda rows: filter_brands(rows, brands))
    if REPEATS in fact_df.columns:
        single = chosen(fact_df.where(~F.col(REPEATS) & F.col("sale_id").isNotNull()))
        rows = fact_as_components(single, *[F.col(c).alias(name) for c, name in GOVERNED_VALUES.items()])
        repeated = fact_df.where(REPEATS)
        rows = rows.unionByName(join_governed_values(chosen(fact_as_components(repeated)), repeated))
    else:
        rows = join_governed_values(chosen(fact_as_components(fact_df)), fact_df)
    return _with_cell_totals(rows, t)


def _with_cell_totals(rows: DataFrame, t: RawTables) -> DataFrame:
    """Add what the rival definitions need of each row's month and market."""
    return attach_market_denominators(with_event_period(rows, t), class_totals=market_class_totals(t.market_units))


def sale_spreads(fact_df: DataFrame, t: RawTables) -> DataFrame:
    """The spread of every scenario for each fact row with a sale id.

    Spreads don't depend on governed values, so rows are not paired and the fact is read once.
    """
    return scenario_spreads(_with_cell_totals(fact_as_components(fact_df.where("sale_id is not null")), t))


def divergence_report(fact_df: DataFrame, t: RawTables, brands: BrandSelection = None) -> DataFrame:
    """The 41-column divergence report derived from a (stored) fact."""
    return metric_divergence(divergence_rows(fact_df, t, brands))


def publish_certified(t: RawTables, ledger: DataFrame, root: str, tolerance: Decimal) -> tuple[DataFrame, DataFrame]:
    """Store the fact's rows that pass every check apart from those that fail one.

    Returns both stored tables, ``certified/fct_brand_revenue`` and
    ``quarantine/fct_brand_revenue`` under ``root``; the second names the failed
    checks. Rows in quarantine are logged as a warning. A rerun replaces both.
    """
    built = store(fact(t), f"{root}/checked/fact")
    ids = t.brand_lookup.select("brand_id"), t.country_lookup.select("country_id")
    checked = store(failed_checks(built, *ids, ledger, tolerance), f"{root}/checked/rows")
    certified = store(checked.where("failed_checks = ''").drop("failed_checks"), f"{root}/certified/fct_brand_revenue")
    quarantined = store(checked.where("failed_checks <> ''"), f"{root}/quarantine/fct_brand_revenue")
    held_back = quarantined.count()
    if held_back:
        log.warning("%d fact rows failed a check and are in quarantine", held_back)
    return certified, quarantined


def store_apart(df: DataFrame, accepted: Column, root: str, names: tuple[str, str]) -> DataFrame:
    """Store the rows that are accepted apart from all others; return both together.

    They are tables under ``root`` with the two ``names``, in that order. A rerun replaces both.
    """
    checked = store(df, f"{root}/checked")
    good = store(checked.where(accepted), f"{root}/{names[0]}")
    return good.unionByName(store(checked.where(~accepted), f"{root}/{names[1]}"))


def publish_marts(spark: SparkSession, source_dir: str, target_root: str, database: str | None = None) -> DataFrame:
    """Rebuild every layer as one new version; return stored row counts.

    Stores ``seeds/seed_finance_gl``, ``dimensions/{dim_brands, dim_countries,
    dim_market_class}``, ``facts/fct_brand_revenue``,
    ``reports/{rpt_governed_revenue, rpt_metric_divergence}`` and
    ``metrics/time_spine`` in a folder of their own and registers the staging
    views. Only when all are complete do readers of ``target_root`` find them (see
    :mod:`revgov.plans.versions`), so a stopped build changes nothing for them.
    Returns ``layer, table_name, row_count`` counted from the stored tables.

    With ``database``, views of that catalog database then show the new tables.
    They change one by one; :class:`revgov.plans.dashboard.Marts` reads all from
    one build.
    """
    t = RawTables(spark, source_dir)
    inputs = input_state(t)
    folder = versions.new_build(target_root)
    stored: dict[str, DataFrame] = {}

    def put(table: str, df: DataFrame) -> None:
        stored[table] = store(df, f"{folder}/{table}")

    put("seeds/seed_finance_gl", load_ledger(spark, table_path(source_dir, "finance_gl")))
    publish_views(spark, t)
    put("dimensions/dim_brands", dim_brands(t.sales, t.brand_lookup))
    put("dimensions/dim_countries", dim_countries(t.sales, t.country_lookup))
    put("dimensions/dim_market_class", dim_market_class(t.market_units))
    stored |= store_reports(t, folder)
    put("metrics/time_spine", time_spine(spark, SPINE_START, SPINE_END))
    versions.publish(spark, target_root, folder, list(stored), inputs)
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in stored:
            name = table.rsplit("/", 1)[1]
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{folder}/{table}`")

    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table.split("/")[0]).alias("layer"), F.lit(table.split("/")[1]).alias("table_name"), "row_count"
        )
        for table, df in stored.items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def store_reports(t: RawTables, folder: str) -> dict[str, DataFrame]:
    """Store the fact and, from it, both reports under ``folder``, all by brand name."""
    # Market totals are counted and joined for the fact and again for the divergence report.
    t = t.replaced("raw_market_units", store(market_units_by_segment(t.market_units), f"{folder}/work/market_units"))
    fact_table, governed, divergence = "facts/fct_brand_revenue", "reports/rpt_governed_revenue", "reports/rpt_metric_divergence"
    stored = {fact_table: store_fact(t, f"{folder}/{fact_table}")}
    # The governed report is made row by row, so its files keep the fact's order.
    stored[governed] = store(governed_report(stored[fact_table], t.country_lookup), f"{folder}/{governed}")
    stored[divergence] = store_by_brand(divergence_rows(stored[fact_table], t), f"{folder}/{divergence}", finish=metric_divergence)
    return stored


def input_state(t: RawTables) -> str:
    """Changes whenever a file does from which the fact and reports are built."""
    return versions.files_state(t.spark, [table_path(t.source_dir, name) for name in REPORT_INPUTS])
