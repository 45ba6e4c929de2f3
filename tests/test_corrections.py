"""Repeated feed rows and comparisons over time, with figures worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from tables import LOADED, d, month, write_tables

from revgov.operators import comparisons, corrections
from revgov.plans import jobs
from revgov.schemas import RAW_SCHEMAS


def table(spark, name: str, *rows: dict):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def sale(sale_id: str, gross: str | None, at=month(1), units: int = 10, brand: str = "A") -> dict:
    return dict(sale_id=sale_id, brand_id=brand, country_id="US", sale_month=at, paid_units_shipped=units,
                gross_revenue=None if gross is None else d(gross))


def claim(receipt_id: str, sale_id: str, amount: str | None) -> dict:
    return dict(receipt_id=receipt_id, sale_id=sale_id, chargeback_actual=None if amount is None else d(amount), loaded_at=LOADED)


@pytest.mark.parametrize("hot_sale_rows", [1_000_000, 2])
def test_claims_are_paid_once_and_held_back_with_reasons(spark, hot_sale_rows):
    claims = table(
        spark, "raw_chargebacks_actual",
        claim("resent", "s1", "30.00"), claim("resent", "s1", "30.00"), claim("resent", "s1", None),
        claim("two amounts", "s1", "5.00"), claim("two amounts", "s1", "6.00"),
        claim("two sales", "s1", "7.00"), claim("two sales", "s2", "7.00"),
        claim("empty", "s2", None), claim("stray", "gone", None), claim("stray", "gone", "-4.00"),
    )
    sales = table(spark, "raw_sales", sale("s1", "100.00"), sale("s1", "100.00"), sale("s2", "50.00"))
    accruals = table(
        spark, "raw_chargebacks_accrual",
        dict(sale_id="s1", chargeback_accrued=d("9.00")), dict(sale_id="s2"), dict(sale_id="gone", chargeback_accrued=d("1.00")),
    )
    got = corrections.validate_chargeback_claims(claims, sales, accruals, hot_sale_rows, salt_buckets=3)
    assert {r["receipt_id"]: tuple(r)[1:] for r in got.collect()} == {
        "resent": (3, "s1", d("30.00"), "", d("30.00"), d("30.00"), True),
        "two amounts": (2, "s1", None, "copies_disagree", d("0.00"), d("11.00"), True),
        "two sales": (2, None, d("7.00"), "copies_disagree", d("0.00"), d("14.00"), True),
        "empty": (1, "s2", None, "no_amount", d("0.00"), d("0.00"), False),
        "stray": (2, "gone", d("-4.00"), "no_sale", d("0.00"), d("-4.00"), True),
    }


def test_repeated_sales_count_once(spark, scratch):
    def rebate(rebate_id, sale_id, amount):
        return dict(rebate_id=rebate_id, sale_id=sale_id, govt_rebate_amount=d(amount))

    def back(return_id, value):
        return dict(return_id=return_id, sale_id="twice", return_value=d(value), loaded_at=LOADED)

    folder = write_tables(spark, f"{scratch}/in", {
        "raw_sales": [sale("twice", "100.00"), sale("twice", "100.00"), sale("once", "80.00"), sale("moved", "60.00"),
                      sale("moved", "60.00", at=month(2)), sale("unknown", None)],
        # Resubmitted with the same amount for one sale and with another amount for the other.
        "raw_rebates_govt": [rebate("g1", "twice", "10.00"), rebate("g1-R1", "twice", "10.00"),
                             rebate("g2", "once", "8.00"), rebate("g2-R1", "once", "9.00")],
        "raw_returns": [back("x1", "5.00"), back("x1", "5.00"), back("x2", "1.00")],
    })
    got = {r["sale_id"]: r for r in jobs.repair_repeated_sales(spark, folder).collect()}
    figures = {k: (r["net_revenue"], r["conflicts"], r["published_net_revenue"], r["removed"]) for k, r in got.items()}
    assert figures == {
        # Four fact rows of 100 - 10 - 11 each; once repaired, 100 - 10 - 6.
        "twice": (d("84.00"), "", d("316.00"), d("232.00")),
        "once": (None, "govt_rebate_amount", d("143.00"), None),
        "moved": (d("60.00"), "sale_month", d("120.00"), d("60.00")),
        "unknown": (None, "", None, None),
    }
    assert got["moved"]["sale_month"] is None and got["moved"]["brand_id"] == "A"


def test_change_on_a_year_earlier(spark):
    columns = "brand_id string, country_id string, quarter_start date, units bigint, gross decimal(38,2), net_revenue decimal(38,2)"
    quarters = spark.createDataFrame([
        ("A", "US", month(1), 100, d("1000.00"), d("800.00")),
        ("A", "US", month(1, 2025), 120, d("1320.00"), d("990.00")),
        ("B", "US", month(1, 2025), 5, d("50.00"), d("40.00")),
        ("C", "US", month(4), 5, d("50.00"), d("-40.00")),
        ("C", "US", month(7), 1, d("1.00"), d("1.00")),
        ("A", "US", month(4, 2025), 0, d("0.00"), d("0.00")),
    ], columns)
    got = {(r["brand_id"], r["quarter_start"]): tuple(map(int, tuple(r)[3:])) for r in comparisons.revenue_change_bridge(quarters).collect()}
    assert got == {
        # Twenty percent more units bring 160, ten percent higher prices 96 more; the rest went to deductions.
        ("A", month(1, 2025)): (800, 990, 190, 160, 96, -66, 0),
        ("B", month(1, 2025)): (0, 40, 40, 0, 0, 0, 40),
        ("C", month(4, 2025)): (-40, 0, 40, 0, 0, 0, 40),
        ("A", month(4, 2025)): (0, 0, 0, 0, 0, 0, 0),
    }
    assert comparisons.revenue_change_bridge(quarters.limit(0)).count() == 0


def test_molecules_that_come_and_go(spark):
    def units(molecule, at, total):
        return dict(molecule=molecule, therapeutic_class="c", sub_class="s", is_branded=True, country_id="US", month=at, total_units=total)

    market = table(
        spark, "raw_market_units", units("old", month(1), 20), units("old", month(2), 10), units("stays", month(3), 10),
        units("stays", month(1, 2025), 20), units("new", month(3, 2025), 40), units("new", month(3, 2025), None),
    )
    got = {(r["molecule"], r["quarter_start"].year): tuple(r)[6:] for r in comparisons.competitor_share_shift(market).collect()}
    assert got == {
        ("old", 2024): (30, 0, 75.0, None, None), ("stays", 2024): (10, 0, 25.0, None, None),
        ("old", 2025): (0, 30, 0.0, 75.0, -75.0), ("stays", 2025): (20, 10, 33.33, 25.0, 8.33), ("new", 2025): (40, 0, 66.67, 0.0, 66.67),
    }


def test_reported_figures_follow_a_definition(spark, scratch):
    folder = write_tables(spark, f"{scratch}/in", {
        "raw_sales": [sale("s1", "100.00"), sale("s2", "200.00", at=month(2)), sale("s3", None, brand="B")],
        "raw_rebates_govt": [dict(rebate_id="g1", sale_id="s1", govt_rebate_amount=d("20.00")),
                             dict(rebate_id="g2", sale_id="s2", govt_rebate_amount=d("40.00"))],
        "finance_gl": [
            # 81.60 is just within 2% of 80, 163.30 just beyond 2% of 160.
            dict(brand_id="A", country_id="US", gl_month="2024-01-01", gl_net_revenue=d("81.60")),
            dict(brand_id="A", country_id="US", gl_month="2024-02-01", gl_net_revenue=d("163.30")),
            dict(brand_id="A", country_id="US", gl_month="2024-02-01", gl_net_revenue=d("-160.00")),
            dict(brand_id="B", country_id="US", gl_month="2024-01-01", gl_net_revenue=d("10.00")),
        ],
    })
    got = {r["definition"]: tuple(r)[2:] for r in jobs.match_reported_figures(spark, folder).collect()}
    assert got == {"no_deductions": (2, 0, False)} | {name: (2, 1, True) for name in list(comparisons.DEFINITIONS)[1:]}


def test_where_recent_months_will_end(spark, scratch):
    def back(return_id, sale_id, sold, returned, value):
        return dict(return_id=return_id, sale_id=sale_id, country_id="US", original_sale_month=sold, return_month=returned,
                    return_value=d(value), loaded_at=LOADED)

    folder = write_tables(spark, f"{scratch}/in", {
        "raw_sales": [sale("s1", "100.00"), sale("s2", "300.00", at=month(2)), sale("s3", "200.00", at=month(3))],
        "raw_rebates_govt": [dict(rebate_id=s, sale_id=s, govt_rebate_amount=d("0.00")) for s in ("s1", "s2")],
        "contract_terms": [dict(brand_id="A", net_price=d("1.00"), govt_pct=d("0.1000"), comm_pct=d("0.0000"), cback_pct=d("0.0000"))],
        "raw_returns": [
            back("x1", "s1", month(1), month(2), "8.00"), back("x2", "s2", month(2), month(3), "12.00"),
            back("x3", "s1", month(1), month(3), "5.00"), back("x4", "s1", month(1), month(4), "50.00"),
        ],
    })
    got = {r["sale_month"].month: tuple(r)[2:] for r in jobs.expected_final_net_revenue(spark, folder).collect()}
    # By March 20 of 400 came back after one month, and 5 of 100 after two; April's return isn't known yet.
    assert got[1] == (d("87.00"), d("0.00"), 0.0, 87.0)
    assert got[2] == (d("288.00"), d("0.00"), pytest.approx(15.0), pytest.approx(273.0))
    assert got[3] == (d("200.00"), d("20.00"), pytest.approx(20.0), pytest.approx(160.0))
