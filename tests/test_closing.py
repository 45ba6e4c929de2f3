"""Certified tables, stored dashboards and period-close questions, with figures worked out by hand."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from tables import d, month, worked_example, write_tables

from revgov.__main__ import main
from revgov.operators import accounting, closing, reports
from revgov.plans import build, jobs
from revgov.plans.dashboard import PAGES, Marts
from revgov.sources.tables import RawTables


@pytest.fixture()
def example(spark, scratch):
    """The worked example with a repeated sale; all values are made up for the tests."""
    tables = copy.deepcopy(worked_example())
    tables["raw_sales"].append(dict(tables["raw_sales"][2]))
    return write_tables(spark, f"{scratch}/in", tables)


def test_rows_that_fail_a_check_are_quarantined(spark, example):
    got = sorted((r["sale_id"], r["failed_checks"], r["certified"]) for r in jobs.publish_certified_revenue(spark, example).collect())
    assert got == [
        # w1 nets 690 against a ledger figure of 700, w2 1439.50 against 1400.
        ("w1", "", True),
        ("w2", "reconcile_with_ledger", False),
        ("w3", "unique:sale_id", False),
        ("w3", "unique:sale_id", False),
        ("w4", "not_null:market_share_pct_sub_class,accepted_values:brand_id", False),
    ]


def test_dashboard_answers_from_stored_tables_only(spark, example, scratch):
    marts = Marts.build(RawTables(spark, example), f"{scratch}/marts")
    before = {r["scenario"]: tuple(r) for r in marts.overview(["Alpha", "Alpha", None, "nobody"]).collect()}
    assert list(before) == list(PAGES)
    assert all(row[3:] == (1, 1, 2, 2, 1) for row in before.values())
    write_tables(spark, example, {})
    assert {r["scenario"]: tuple(r) for r in Marts(spark, f"{scratch}/marts").overview(["Alpha"]).collect()} == before
    assert [tuple(r)[1:] for r in marts.overview([]).collect()] == [(None, None, 0, 0, 0, 0, 0)] * 5


def test_commands_read_published_tables(spark, example, scratch, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    Marts.build(RawTables(spark, example), f"{scratch}/marts")
    store = ["--store", f"{scratch}/marts", "--output"]
    assert main(["dashboard", "rebate_netting", "--brand", "Alpha", "--brand", "Beta", *store, f"{scratch}/page"]) == 0
    assert spark.read.parquet(f"{scratch}/page/summary").count() == 2
    assert spark.read.parquet(f"{scratch}/page/detail").count() == 6  # the repeated sale pairs with itself
    request = ["metrics", "net_revenue", "units_sold", "--by", "brand_id", "--grain", "year", "--where", "country_id = 'US' and brand_id = 'A'"]
    assert main([*request, *store, f"{scratch}/metrics"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/metrics").collect()] == [("A", month(1), d("2129.50"), 300)]


def test_restated_month(spark, example):
    t = RawTables(spark, example)
    loads = [("w1", dt.datetime(2024, 1, 31, 23, 59), d("5.00")), ("w1", dt.datetime(2024, 3, 1), d("20.00")), ("w3", dt.datetime(2024, 3, 9), d("1.00"))]
    returns = spark.createDataFrame(loads, "sale_id string, loaded_at timestamp, return_value decimal(18,2)")
    parts = build.components(t, t.returns.where("false"))
    got = [tuple(r)[2:] for r in closing.period_close_restatements(parts, returns).where("sale_month = '2024-01-01'").orderBy("close_month").collect()]
    # January nets 720 + 2 x 500 + 0; the return on the repeated sale counts twice.
    assert got == [
        (month(1), d("1715.00"), None, d("0.00")),
        (month(2), d("1715.00"), d("0.00"), d("0.00")),
        (month(3), d("1693.00"), d("-22.00"), d("-22.00")),
    ]


def test_returns_without_a_country_restate_their_month(spark):
    parts = [("a", "DE", d("100.00")), ("b", None, d("100.00"))]
    none = d("0.00")
    parts = spark.createDataFrame(
        [(sale, country, month(1), gross, none, none, none, none) for sale, country, gross in parts],
        "sale_id string, country_id string, sale_month date, gross_revenue decimal(18,2), govt_rebate decimal(18,2), "
        "commercial_rebate decimal(18,2), chargeback_accrual decimal(18,2), returns_on_booking_month decimal(38,2)",
    )
    returns = spark.createDataFrame([(sale, dt.datetime(2024, 2, 9), d("30.00")) for sale in "ab"], "sale_id string, loaded_at timestamp, return_value decimal(18,2)")
    got = {(r["country_id"], r["close_month"].month): r["net_revenue"] for r in closing.period_close_restatements(parts, returns).collect()}
    assert got == {(country, close): d(net) for country in ("DE", None) for close, net in ((1, "100.00"), (2, "70.00"))}


def test_claims_without_a_country_are_reserved_for(spark):
    accruals = spark.createDataFrame([(c, month(m), d("100.00")) for c in ("US", None) for m in (1, 2)], "country_id string, sale_month date, chargeback_accrued decimal(18,2)")
    claims = spark.createDataFrame([(c, month(1), month(2), d("40.00")) for c in ("US", None)], "country_id string, original_sale_month date, receipt_month date, chargeback_actual decimal(18,2)")
    got = {(r["country_id"], r["sale_month"].month): (r["received"], r["expected"]) for r in closing.chargeback_reserve(accruals, claims).collect()}
    assert got == {(c, m): row for c in ("US", None) for m, row in ((1, (d("40.00"), 0.0)), (2, (d("0.00"), pytest.approx(40.0))))}


def test_reserve_expects_what_earlier_months_brought(spark):
    accruals = spark.createDataFrame([("US", month(m), d("100.00")) for m in (1, 2, 3)], "country_id string, sale_month date, chargeback_accrued decimal(18,2)")
    claims = [("US", month(1), month(2), d("40.00")), ("US", month(1), month(3), d("30.00")), ("US", month(2), month(3), d("60.00")), ("US", month(2), month(4), d("9.00"))]
    claims = spark.createDataFrame(claims, "country_id string, original_sale_month date, receipt_month date, chargeback_actual decimal(18,2)")
    got = {r["sale_month"].month: (r["received"], r["expected"], r["reserve_gap"]) for r in closing.chargeback_reserve(accruals, claims).collect()}
    # Half of an accrual is claimed after one month, 30% after two.
    assert got == {1: (d("70.00"), 0.0, 30.0), 2: (d("60.00"), pytest.approx(30.0), pytest.approx(10.0)), 3: (d("0.00"), pytest.approx(80.0), pytest.approx(20.0))}


def test_opposite_demand_signals_form_runs(spark):
    units = {1: (10, 10), 2: (12, 9), 3: (15, 7), 4: (14, 8), 6: (20, 1), 7: (20, 0), 8: (21, None)}
    rows = [("A", "US", month(m), shipped, sold) for m, (shipped, sold) in units.items()]
    feed = spark.createDataFrame(rows, "brand_id string, country_id string, month date, units_shipped_to_distributor long, units_sold_to_pharmacy long")
    got = [tuple(r)[2:] for r in closing.demand_signal_conflicts(feed).orderBy("first_month").collect()]
    assert got == [
        ("shipments_up_demand_down", month(2), month(3), 2, 5, -3, 11),
        ("shipments_down_demand_up", month(4), month(4), 1, -1, 1, 6),
    ]


def test_accounting_rules_by_hand(spark, example):
    t = RawTables(spark, example)
    valued = {tuple(r)[:5] for r in accounting.value_units(t.sales, t.returns, t.contract_terms).where("record_id in ('w1', 'w3', 'x1')").collect()}
    assert valued == {
        ("sale", "w1", "S-A-US-202401", 100, d("1000.00")),
        ("sale", "w3", "S-B-US-202401", 50, None),  # no contract terms
        ("return", "x1", "S-A-US-202401", 2, d("20.00")),
    }
    accrued = accounting.accrue_deductions(t.sales, t.contract_terms).where("sale_id = 'w2'").first()
    assert tuple(accrued)[2:] == (d("2000.00"), d("360.00"), d("140.00"), d("60.00"))
    posted = {r["accrual_id"]: r["posting_month"] for r in accounting.post_with_lag(t.chargebacks_accrual, 11).collect()}
    assert posted == {"a1": month(12), "a2": month(1, 2025)}
    trued = {r["accrual_id"]: tuple(r)[3:] for r in accounting.accrual_true_up(t.chargebacks_accrual, t.chargebacks_actual).collect()}
    assert trued == {"a1": (d("33.00"), d("3.00")), "a2": (d("57.00"), d("-3.00"))}
    extract = {tuple(r)[0::2]: r["gl_gross_revenue"] for r in accounting.ledger_extract(build.fact(t)).collect()}
    assert extract[("B", month(1), d("1000.00"))] == d("1000.00")  # the repeated sale counts twice


def test_null_names_match_nothing(spark):
    rows = spark.createDataFrame([("None",), (None,), ("A",)], "brand_name string")
    assert [r[0] for r in reports.filter_brands(rows, [None, "A"]).collect()] == ["A"]
