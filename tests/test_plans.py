"""Physical plans: shuffles shared, lookups broadcast, scans pruned, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from revgov.operators.divergence import metric_divergence
from revgov.operators.publishing import metric_rollups
from revgov.plans import build, jobs
from revgov.sources.tables import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture()
def large_input_planning(spark):
    """Plan as for large inputs: no table is small enough to broadcast by file size."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_fact_shuffles_each_feed_once_on_sale_id(spark, large_input_planning):
    plan = plan_text(build.fact(RawTables(spark, data_dir("sf0.001"))))
    sale_id_shuffles = re.findall(r"Arguments: hashpartitioning\(sale_id#\d+, \d+\)", plan)
    # Sales, two rebate feeds, accruals, sell-through and the per-sale returns.
    assert len(sale_id_shuffles) == 6
    assert plan.count("SortMergeJoin LeftOuter") == 5
    # Brand master and sub-class totals are broadcast after their size checks.
    assert plan.count("BroadcastHashJoin LeftOuter") == 2
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)


def test_split_hot_sales_keep_one_shuffle_per_feed(spark, large_input_planning):
    from revgov.operators.joins import sale_components

    t = RawTables(spark, data_dir("odd"))
    plan = plan_text(sale_components(
        t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.returns, t.sellthrough,
        hot_sale_rows=1, salt_buckets=4,
    ))
    salted_shuffles = re.findall(r"Arguments: hashpartitioning\(sale_id#\d+, _salt#\d+, \d+\)", plan)
    assert len(salted_shuffles) == 6
    assert plan.count("SortMergeJoin LeftOuter") == 5
    # The hot-key set is broadcast to all six inputs.
    assert plan.count("BroadcastHashJoin LeftOuter") == 6
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)


def test_returns_are_aggregated_before_the_shuffle(spark, large_input_planning):
    plan = plan_text(build.fact(RawTables(spark, data_dir("sf0.001"))))
    assert "partial_sum(return_value" in plan


def test_rollups_sum_all_periods_of_a_product_in_place(spark, large_input_planning):
    plan = plan_text(metric_rollups(build.fact(RawTables(spark, data_dir("sf0.001")))))
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    # Rows are copied for each country and grain after the last shuffle.
    assert any(re.fullmatch(r"dimension#\d+, dimension_value#\d+", keys) for keys in shuffles)
    assert not any("grain" in keys or "metric_time" in keys for keys in shuffles)


def test_rollups_take_the_months_of_countries_as_they_are(spark, large_input_planning):
    plan = plan_text(metric_rollups(build.fact(RawTables(spark, data_dir("sf0.001")))))
    copies = re.findall(r"Arguments: explode\(.*\), ", plan)
    # One copy for each product level, then one for each other country and grain combination.
    assert sorted({text.count("by_country") for text in copies}) == [0, 5]


def test_divergence_figures_stay_small_enough_to_be_compiled(spark, large_input_planning, scratch):
    t = RawTables(spark, data_dir("sf0.001"))
    build.divergence_rows(build.fact(t), t).write.parquet(f"{scratch}/rows")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        metric_divergence(spark.read.parquet(f"{scratch}/rows")).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(build.fact(RawTables(spark, data_dir("sf0.001"))))
    assert "ReadSchema: struct<sale_id:string,units_sold_to_pharmacy:bigint>" in plan
    assert "raw_chargebacks_actual" not in plan


def test_cutoff_filter_reaches_the_scan(spark):
    t = RawTables(spark, data_dir("sf0.001"))
    plan = plan_text(t.returns.where(F.col("loaded_at") <= F.lit("2025-01-01").cast("timestamp")))
    assert re.search(r"PushedFilters: \[IsNotNull\(loaded_at\), LessThanOrEqual\(loaded_at,", plan)


LAZY_QUERIES = [
    "rpt_metric_divergence_rows", "divergence_kpis", "brand_summary", "detail_market_share", "check_not_null",
    "check_accepted_values", "reconcile_with_ledger", "metric_ratios", "inventory_rollforward", "value_units",
    "accrual_true_up", "join_ledger", "join_event_period", "divergence_market_share",
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_queries_stay_in_the_jvm_and_never_pair_all_rows(spark, query):
    folder = data_dir("sf0.001")
    if query == "rpt_metric_divergence_rows":
        t = RawTables(spark, folder)
        df = build.divergence_report(build.fact(t), t)
    else:
        df = getattr(jobs, query)(spark, folder)
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES), plan


def test_declared_fact_schema_matches_the_build(spark):
    from revgov.operators.governed import FACT_SCHEMA

    fact = build.fact(RawTables(spark, data_dir("odd")))
    assert [(f.name, f.dataType) for f in fact.schema] == [(f.name, f.dataType) for f in FACT_SCHEMA]


def test_stored_fact_joins_only_repeated_sales(spark, scratch):
    t = RawTables(spark, data_dir("odd"))
    stored = build.store_fact(t, f"{scratch}/fact")
    plan = plan_text(build.divergence_report(stored, t))
    # One join pairs rows by sale, and both its sides read repeated sales alone.
    assert len(re.findall(r"Left keys \[1\]: \[sale_id#\d+\]\nRight keys \[1\]: \[_gov_sale_id#\d+\]\nJoin type: Inner", plan)) == 1
    scans = re.findall(r"PushedFilters: \[IsNotNull\(sale_repeats\), (\S+),", plan)
    assert sorted(scans) == ["EqualTo(sale_repeats,true)"] * 2 + ["Not(EqualTo(sale_repeats,true))"]


def test_catalog_views_show_the_published_tables(spark, scratch):
    counts = {r.table_name: r.row_count for r in build.publish_marts(spark, data_dir("odd"), scratch, database="marts_plan_test").collect()}
    for name in ("fct_brand_revenue", "rpt_metric_divergence"):
        assert counts[name] == spark.table(f"marts_plan_test.{name}").count()
