"""Gross-to-net answers worked out by hand for four made-up sales."""

from __future__ import annotations

import copy
from decimal import Decimal

import pytest

from revgov.plans import jobs
from tables import d, month, worked_example, write_tables


def by_sale(df, *columns):
    return {r["sale_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")), worked_example())


def variant(spark, tmp_path, change):
    tables = copy.deepcopy(worked_example())
    change(tables)
    return write_tables(spark, str(tmp_path), tables)


def test_fact(spark, folder):
    fact = jobs.fct_brand_revenue(spark, folder)
    got = by_sale(
        fact, "total_deductions", "net_revenue", "net_revenue_margin_pct", "units_sellthrough",
        "sub_class_total_units", "market_share_pct_sub_class", "market_share_pct_branded_only",
    )
    assert got == {
        "w1": (d("310.00"), d("690.00"), 69.0, 90, 1000, 10.0, 25.0),
        "w2": (d("560.50"), d("1439.50"), 71.98, 205, 1000, 20.0, 50.0),
        "w3": (d("0.00"), d("500.00"), 100.0, 50, 1000, 5.0, 12.5),
        "w4": (d("0.00"), d("0.00"), None, 0, 0, None, None),
    }


def test_divergence(spark, folder):
    report = jobs.rpt_metric_divergence(spark, folder)
    got = by_sale(
        report, "s1_team_d_all_deductions", "s2_cash_basis", "s4_returns_on_return_month",
        "s5_market_share_branded_only", "s1_variance_pct", "s2_variance_pct", "s3_variance_pct",
        "s4_variance_pct", "s5_market_share_spread_pp",
    )
    assert got == {
        "w1": (d("720.00"), d("750.00"), d("720.00"), 20.0, 38.9, 4.2, 10.0, 4.3, 15.0),
        "w2": (d("1439.50"), d("1466.50"), d("1419.50"), 40.0, 38.9, 1.9, 2.5, 1.4, 30.0),
        "w3": (d("500.00"), d("500.00"), d("500.00"), 10.0, 0.0, 0.0, 0.0, 0.0, 7.5),
        "w4": (d("0.00"), d("0.00"), d("0.00"), None, None, None, None, None, 0.0),
    }


def test_booking_month_figure_equals_governed_net(spark, folder):
    report = jobs.rpt_metric_divergence(spark, folder)
    for r in report.collect():
        assert r["s4_returns_on_booking_month"] == r["governed_net_revenue"]
        assert r["s1_team_d_all_deductions"] == r["s2_accrual_basis"]


def test_late_events_reach_no_divergence_row(spark, folder):
    # The March return and the April receipt arrive in months without a sale.
    cash = jobs.chargebacks_by_receipt_month(spark, folder)
    assert {r["cash_month"] for r in cash.collect()} == {month(2), month(4)}
    report = jobs.rpt_metric_divergence(spark, folder)
    assert sum(r["chargeback_cash"] for r in report.collect()) == d("33.00")
    assert sum(r["returns_on_return_month"] for r in report.collect()) == d("20.00")


def test_governed_report_rounds_each_column(spark, folder):
    report = jobs.rpt_governed_revenue(spark, folder)
    w2 = [r for r in report.collect() if r["sale_id"] == "w2"][0]
    assert (w2["gross_revenue"], w2["total_deductions"], w2["net_revenue"], w2["net_revenue_margin_pct"]) == (
        Decimal("2000"), Decimal("561"), Decimal("1440"), 72.0,
    )
    assert w2["country_name"] == "United States"


def test_ungrouped_metrics(spark, tmp_path, folder):
    from revgov.operators.metrics import query_metrics
    from revgov.plans import build
    from revgov.sources.tables import RawTables

    fact = build.fact(RawTables(spark, folder))
    row = query_metrics(
        fact,
        ["revenue_gross", "net_revenue", "total_deductions", "units_sold", "return_units",
         "free_sample_units", "market_denominator_units"],
        grain=None,
    ).collect()
    assert len(row) == 1
    assert tuple(row[0]) == (d("3500.00"), d("2629.50"), d("870.50"), 350, 3, 15, 3000)


def test_reconciliation(spark, folder):
    rows = jobs.reconcile_with_ledger(spark, folder).collect()
    assert [(r["brand_id"], r["sale_month"]) for r in rows] == [("A", month(2))]
    assert round(rows[0]["variance_pct"], 4) == 0.0282


def test_checks(spark, folder):
    not_null = jobs.check_not_null(spark, folder).collect()
    assert [(r["column_name"], r["sale_id"]) for r in not_null] == [("market_share_pct_sub_class", "w4")]
    accepted = jobs.check_accepted_values(spark, folder).collect()
    assert [(r["column_name"], r["value"], r["n_rows"]) for r in accepted] == [("brand_id", "Z", 1)]
    assert jobs.check_unique(spark, folder).count() == 0


def test_inventory_rollforward(spark, folder):
    rows = jobs.inventory_rollforward(spark, folder).collect()
    closing = {(r["brand_id"], r["month"]): (r["opening_units"], r["available_units"], r["closing_units"]) for r in rows}
    assert closing == {("A", month(1)): (0, 100, 10), ("A", month(2)): (10, 210, 5)}


def test_repeated_rebate_row_multiplies_fact_rows(spark, tmp_path):
    def repeat(t):
        t["raw_rebates_govt"].append(dict(t["raw_rebates_govt"][0], rebate_id="g1-R1"))
    folder = variant(spark, tmp_path, repeat)
    assert jobs.fct_brand_revenue(spark, folder).count() == 5
    assert [(r["sale_id"], r["n_rows"]) for r in jobs.check_unique(spark, folder).collect()] == [("w1", 2)]
    # Divergence pairs every component row with every fact row of its sale.
    assert jobs.rpt_metric_divergence(spark, folder).count() == 3 + 4


def test_null_gross_fails_both_not_null_checks(spark, tmp_path):
    def null_gross(t):
        t["raw_sales"][2]["gross_revenue"] = None
    folder = variant(spark, tmp_path, null_gross)
    fact = by_sale(jobs.fct_brand_revenue(spark, folder), "net_revenue")
    assert fact["w3"] == (None,)
    failing = {(r["column_name"], r["sale_id"]) for r in jobs.check_not_null(spark, folder).collect()}
    assert {("gross_revenue", "w3"), ("net_revenue", "w3")} <= failing


@pytest.mark.parametrize("gross, fails", [("510.00", False), ("510.01", True)])
def test_tolerance_is_inclusive(spark, tmp_path, gross, fails):
    def change(t):
        t["raw_sales"][2]["gross_revenue"] = d(gross)
        t["finance_gl"].append(dict(brand_id="B", country_id="US", gl_month="2024-01-01",
                                    gl_gross_revenue=d(gross), gl_net_revenue=d("500.00")))
    folder = variant(spark, tmp_path, change)
    flagged = {r["brand_id"] for r in jobs.reconcile_with_ledger(spark, folder).collect()}
    assert ("B" in flagged) == fails


def test_negative_ledger_passes(spark, tmp_path):
    def change(t):
        t["finance_gl"].append(dict(brand_id="B", country_id="US", gl_month="2024-01-01",
                                    gl_gross_revenue=d("500.00"), gl_net_revenue=d("-500.00")))
    folder = variant(spark, tmp_path, change)
    rows = {r["brand_id"]: r for r in jobs.join_ledger(spark, folder).collect()}
    assert rows["B"]["variance_pct"] < 0
    assert "B" not in {r["brand_id"] for r in jobs.reconcile_with_ledger(spark, folder).collect()}


def test_negative_base_gives_negative_spread(spark, tmp_path):
    def change(t):
        t["raw_rebates_govt"].append(dict(rebate_id="g3", sale_id="w3", brand_id="B", country_id="US",
                                          rebate_month=month(1), govt_rebate_amount=d("600.00"),
                                          govt_rebate_pct_applied=d("1.2000")))
    folder = variant(spark, tmp_path, change)
    fact = by_sale(jobs.fct_brand_revenue(spark, folder), "net_revenue")
    assert fact["w3"] == (d("-100.00"),)
    spread = by_sale(jobs.divergence_rebate_netting(spark, folder), "s1_variance_pct")
    assert spread["w3"] == (-600.0,)


def test_empty_brand_selection(spark, folder):
    from revgov.operators import reports
    from revgov.plans import build
    from revgov.sources.tables import RawTables

    t = RawTables(spark, folder)
    divergence = build.divergence_report(build.fact(t), t)
    assert reports.detail_rebate_netting(divergence, []).count() == 0
    kpis = reports.divergence_kpis(divergence, []).collect()
    assert len(kpis) == 5
    assert {(r["avg_variance"], r["max_variance"], r["brand_count"], r["country_count"]) for r in kpis} == {
        (None, None, 0, 0)
    }


def test_check_suite_reports_overall_failure(spark, folder, caplog):
    import logging

    from revgov.operators import checks

    with caplog.at_level(logging.WARNING, logger="revgov.checks"):
        result = jobs.check_suite(spark, folder)
    rows = {(r["check"], r["column"]): (r["failures"], r["passed"]) for r in result.collect()}
    assert len(rows) == 12
    assert rows[("not_null", "market_share_pct_sub_class")] == (1, False)
    assert rows[("accepted_values", "brand_id")] == (1, False)
    assert rows[("reconcile_with_ledger", "net_revenue")] == (1, False)
    assert rows[("unique", "sale_id")] == (0, True)
    assert "data checks failed: 3 of 12" in caplog.text
    with pytest.raises(checks.CheckSuiteFailed):
        checks.assert_suite_passed(result)


def test_ledger_coverage_gaps(spark, folder):
    gaps = {(r["brand_id"], r["month"], r["side"]) for r in jobs.ledger_coverage_gaps(spark, folder).collect()}
    # Z's only ledger figure is zero, so there is nothing to compare with.
    assert gaps == {("B", month(1), "governed_only"), ("Z", month(1), "no_basis")}


def test_rebate_rate_drift(spark, folder):
    rows = {(r["brand_id"], r["sale_month"]): r for r in jobs.rebate_rate_drift(spark, folder).collect()}
    jan = rows[("A", month(1))]
    assert (jan["effective_govt_pct"], jan["contract_govt_pct"]) == (18.0, 18.0)
    assert jan["effective_chargeback_pct"] == 3.0
    assert rows[("B", month(1))]["contract_govt_pct"] is None
    assert ("Z", month(1)) not in rows  # no positive gross revenue
