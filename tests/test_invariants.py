"""Laws the governed figures obey, checked on the dirty tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from conftest import data_dir
from revgov.operators import aggregates
from revgov.operators.metrics import query_metrics
from revgov.plans import build, jobs
from revgov.schemas import RAW_SCHEMAS
from revgov.sources.tables import RawTables, table_path


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_net_plus_deductions_is_gross(spark):
    fact = build.fact(RawTables(spark, data_dir("odd")))
    known = fact.where(F.col("gross_revenue").isNotNull())
    assert known.where(F.col("net_revenue") + F.col("total_deductions") != F.col("gross_revenue")).count() == 0
    assert fact.where(F.col("gross_revenue").isNull() & F.col("net_revenue").isNotNull()).count() == 0


def test_fact_has_one_row_per_component_row(spark):
    t = RawTables(spark, data_dir("odd"))
    assert build.fact(t).count() == build.components(t).count()
    assert build.components(t).count() >= t.sales.count()


def test_scenario_identities(spark):
    t = RawTables(spark, data_dir("odd"))
    report = build.divergence_report(build.fact(t), t)
    assert report.where(F.col("s1_team_d_all_deductions") != F.col("s2_accrual_basis")).count() == 0
    single = report.groupBy("sale_id").count().where("count = 1").select("sale_id")
    once = report.join(single, "sale_id", "left_semi")
    assert once.where(~F.col("s4_returns_on_booking_month").eqNullSafe(F.col("governed_net_revenue"))).count() == 0
    assert once.where(F.col("s3_ship_in_units") != F.col("governed_units_sold")).count() == 0


def test_both_return_allocations_total_the_same(spark):
    returns = RawTables(spark, data_dir("odd")).returns
    by_sale = aggregates.returns_by_booking_month(returns).agg(F.sum("total_return_value")).first()[0]
    by_month = aggregates.returns_by_return_month(returns).agg(F.sum("return_value_received_this_month")).first()[0]
    assert by_sale == by_month == returns.agg(F.sum("return_value")).first()[0]


def test_grouped_metrics_add_up_to_the_total(spark):
    fact = build.fact(RawTables(spark, data_dir("odd")))
    names = ["revenue_gross", "net_revenue", "total_deductions", "units_sold", "return_units"]
    total = query_metrics(fact, names, grain=None).first()
    for dims, grain in ((["brand_id"], "month"), (["therapeutic_class"], "quarter"), (["country_id"], "year")):
        grouped = query_metrics(fact, names, dims, grain).agg(*[F.sum(n).alias(n) for n in names]).first()
        assert tuple(grouped) == tuple(total)


def test_metric_filter_keeps_only_matching_rows(spark):
    fact = build.fact(RawTables(spark, data_dir("odd")))
    us = query_metrics(fact, ["units_sold"], ["country_id"], "year", where="country_id = 'US'").collect()
    assert {r["country_id"] for r in us} == {"US"}


def test_splitting_inputs_into_many_files_changes_nothing(spark, scratch):
    for name in RAW_SCHEMAS:
        spark.read.parquet(table_path(data_dir("odd"), name)).repartition(7).write.parquet(table_path(scratch, name))
    for query in ("fct_brand_revenue", "divergence_kpis", "inventory_rollforward", "check_suite"):
        assert rows(getattr(jobs, query)(spark, scratch)) == rows(getattr(jobs, query)(spark, data_dir("odd"))), query


def test_every_ledger_row_is_compared_or_listed_as_a_gap(spark):
    folder = data_dir("odd")
    ledger_rows = spark.read.parquet(table_path(folder, "finance_gl")).count()
    compared = jobs.join_ledger(spark, folder).count()
    gaps = jobs.ledger_coverage_gaps(spark, folder)
    assert compared + gaps.where("side = 'ledger_only'").count() == ledger_rows
    governed_cells = jobs.net_revenue_by_ledger_grain(spark, folder).count()
    compared_cells = jobs.join_ledger(spark, folder).select("brand_id", "country_id", "sale_month").distinct().count()
    assert compared_cells + gaps.where("side = 'governed_only'").count() == governed_cells
