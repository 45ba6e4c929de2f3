"""Published builds: complete or not there at all, small to read, and equal to a build from raw tables."""

from __future__ import annotations

import collections
import copy
import itertools

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from tables import d, worked_example, write_tables

from revgov.functions import GRAINS
from revgov.operators.aggregates import market_class_totals, market_sub_class_totals
from revgov.operators.metrics import METRICS, query_metrics
from revgov.operators.publishing import metrics_from_rollups
from revgov.operators.reports import filter_brands
from revgov.plans import build, versions
from revgov.plans.dashboard import Marts
from revgov.sources.tables import RawTables


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    return Marts.build(RawTables(spark, data_dir("odd")), str(tmp_path_factory.mktemp("marts")))


def test_a_stopped_build_leaves_the_one_before_in_use(spark, scratch, monkeypatch):
    tables = copy.deepcopy(worked_example())
    folder, root = f"{scratch}/in", f"{scratch}/out"
    write_tables(spark, folder, tables)
    build.publish_marts(spark, folder, root)
    before = Marts(spark, root)
    found = [rows(before.fact), rows(before.governed), rows(before.divergence)]
    tables["raw_sales"][0]["gross_revenue"] = d("5000.00")
    write_tables(spark, folder, tables)
    monkeypatch.setattr(build, "governed_report", lambda *_: 1 / 0)  # stops right after the fact
    with pytest.raises(ZeroDivisionError):
        build.publish_marts(spark, folder, root)
    after = Marts(spark, root)
    assert after.version == before.version
    assert [rows(after.fact), rows(after.governed), rows(after.divergence)] == found
    monkeypatch.undo()
    build.publish_marts(spark, folder, root)
    assert rows(Marts(spark, root).fact) != found[0]
    assert rows(before.fact) == found[0]  # readers of the older build are not disturbed


def test_tables_are_built_again_only_after_a_change(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    write_tables(spark, folder, worked_example())
    assert versions.current(spark, root) is None
    with pytest.raises(FileNotFoundError):
        Marts(spark, root)
    first = Marts.up_to_date(RawTables(spark, folder), root).version
    assert Marts.up_to_date(RawTables(spark, folder), root).version == first
    write_tables(spark, folder, worked_example())
    assert Marts.up_to_date(RawTables(spark, folder), root).version != first


def test_divergence_from_a_stored_fact_equals_pairing_all_rows(spark, marts):
    t = RawTables(spark, data_dir("odd"))
    assert rows(marts.divergence) == rows(build.divergence_report(build.fact(t), t).select(marts.divergence.columns))
    counts = marts.fact.groupBy("sale_id", "sale_repeats").count()
    assert counts.where("sale_id is not null and sale_repeats <> (count > 1)").isEmpty()


def test_divergence_figures_are_derived_after_rows_are_dealt_to_files(spark, scratch, monkeypatch):
    dealt, real = [], build.store_by_brand

    def noted(df, *args, **options):
        dealt.append(df.columns)
        return real(df, *args, **options)

    monkeypatch.setattr(build, "store_by_brand", noted)
    t = RawTables(spark, write_tables(spark, f"{scratch}/in", worked_example()))
    report = build.store_reports(t, f"{scratch}/out")["reports/rpt_metric_divergence"]
    figures = {c for c in report.columns if c[:2] in ("s1", "s2", "s3", "s4", "s5")}
    assert len(figures) == 18 and not figures & set(dealt[-1])
    assert rows(report) == rows(build.divergence_report(build.fact(t), t))


def test_a_frequent_sale_is_stored_in_several_files(spark, scratch):
    tables = copy.deepcopy(worked_example())
    # Made-up resent files: one sale arrives 400 times.
    tables["raw_sales"] += [dict(tables["raw_sales"][0]) for _ in range(399)]
    t = RawTables(spark, write_tables(spark, f"{scratch}/in", tables))
    stored = build.store_fact(t, f"{scratch}/fact", files=16, hot_sale_rows=100)
    files = stored.where("sale_id = 'w1'").groupBy(F.input_file_name()).count().collect()
    assert len(files) >= 4 and max(r["count"] for r in files) < 250
    assert sum(r["count"] for r in files) == 400 and stored.where("sale_id = 'w1' and not sale_repeats").isEmpty()
    assert stored.columns == [*build.fact(t).columns, "sale_repeats"]


def test_a_request_for_few_brands_reads_few_rows(spark, scratch):
    stored = build.store_fact(RawTables(spark, data_dir("sf0.01")), f"{scratch}/fact", files=64)
    names = [r[0] for r in stored.select("brand_name").where("brand_name is not null").distinct().orderBy("brand_name").collect()]

    def scanned(brands):
        found = filter_brands(stored, brands).select("sale_id")
        assert found.collect()
        return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    one, three, every = scanned(names[:1]), scanned(names[:3]), scanned(names)
    assert one < three < every / 2
    assert one < every / 4


@pytest.mark.parametrize("group_by", [[], ["country_id"], ["brand_id"], ["country_id", "sub_class"], ["brand_name", "country_id"], ["therapeutic_class"]])
def test_rollups_answer_every_metric_as_the_fact_does(marts, group_by):
    for grain in (*GRAINS, None):
        got = marts.metrics(list(METRICS), group_by, grain)
        assert all("/metrics/rollups/" in path for path in got.inputFiles())
        want = query_metrics(marts.fact, list(METRICS), group_by, grain)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert rows(got) == rows(want)


def test_other_requests_are_answered_from_the_stored_fact(marts):
    for group_by, where in itertools.product((["brand_id", "sub_class"], ["sale_id"]), (None, "country_id = 'US'")):
        assert metrics_from_rollups(marts.rollups, ["net_revenue"], group_by) is None
        got = marts.metrics(["net_revenue"], group_by, "year", where)
        assert all("/facts/fct_brand_revenue/" in path for path in got.inputFiles())
        assert rows(got) == rows(query_metrics(marts.fact, ["net_revenue"], group_by, "year", where))
    with pytest.raises(ValueError):
        marts.metrics(["no such metric"])


def test_market_totals_are_taken_from_few_stored_rows(spark, marts):
    panel = RawTables(spark, data_dir("odd")).market_units
    stored = spark.read.parquet(f"{marts.version.folder}/work/market_units")
    assert stored.count() < panel.count()
    for totals in (market_sub_class_totals, market_class_totals):
        assert rows(totals(stored)) == rows(totals(panel))
