"""Dashboard queries: selections, row order and literal name matching."""

from __future__ import annotations

import collections
import copy

import pytest

from conftest import data_dir
from revgov.operators import reports
from revgov.plans import build, jobs
from revgov.sources.tables import RawTables
from tables import worked_example, write_tables


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def sort_key(month, name, country):
    # Ascending with NULLs last, text in code-point order.
    return tuple((v is None, v if v is not None else "") for v in (month, name, country))


def test_selecting_brands_early_equals_filtering_the_full_report(spark):
    t = RawTables(spark, data_dir("odd"))
    picked = jobs.first_class_brands(t.brand_lookup)
    fact = build.fact(t)
    early = build.divergence_report(fact, t, picked)
    late = reports.filter_brands(build.divergence_report(fact, t), picked)
    assert early.count() > 0
    assert rows(early) == rows(late)


@pytest.mark.parametrize("query", [
    "detail_rebate_netting", "detail_chargeback_timing", "detail_sellthrough", "detail_returns_allocation",
    "detail_market_share", "governed_share_detail", "governed_revenue_detail",
])
def test_detail_rows_come_in_month_brand_country_order(spark, query):
    got = getattr(jobs, query)(spark, data_dir("odd")).collect()
    assert got
    keys = [sort_key(r["month"], r["brand_name"], r["country_id"]) for r in got]
    assert keys == sorted(keys)


def test_sorted_report_order(spark):
    got = jobs.sort_report(spark, data_dir("odd")).collect()
    keys = [sort_key(r["sale_month"], r["brand_id"], r["country_id"]) for r in got]
    assert keys == sorted(keys)


def test_distinct_brands_code_point_order_null_last(spark):
    names = [r["brand_name"] for r in jobs.distinct_brands(spark, data_dir("odd")).collect()]
    assert names[-1] is None
    assert names[:-1] == sorted(names[:-1])
    assert len(names) == len(set(names))


def test_names_with_quotes_match_literally(spark, scratch):
    tables = copy.deepcopy(worked_example())
    # A made-up brand name with quotes and a trailing space.
    tables["brand_lookup"][0]["brand_name"] = "O'Brien \"Forte\" "
    folder = write_tables(spark, scratch, tables)
    t = RawTables(spark, folder)
    report = build.fact(t)
    assert reports.filter_brands(report, ["O'Brien \"Forte\" "]).count() == 2
    assert reports.filter_brands(report, ["O'Brien \"Forte\""]).count() == 0
    assert reports.filter_brands(report, []).count() == 0


def test_brand_summary_is_one_row_per_named_brand(spark):
    names = [r["brand_name"] for r in jobs.brand_summary(spark, data_dir("odd")).collect()]
    assert names == [r["brand_name"] for r in jobs.distinct_brands(spark, data_dir("odd")).collect() if r["brand_name"] is not None]


def test_many_picked_names_are_joined(spark, monkeypatch):
    t = RawTables(spark, data_dir("odd"))
    picked = jobs.first_class_brands(t.brand_lookup)
    few = rows(reports.filter_brands(t.brand_lookup, picked))
    monkeypatch.setattr(reports, "FILTERED_NAMES", 1)
    assert rows(reports.filter_brands(t.brand_lookup, jobs.first_class_brands(t.brand_lookup))) == few
