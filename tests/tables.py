"""Write small hand-made input tables to a folder, in the input layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revgov.schemas import RAW_SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every raw table (missing ones empty) as ``<folder>/<name>.parquet``."""
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def d(text: str) -> Decimal:
    return Decimal(text)


def month(m: int, year: int = 2024) -> dt.date:
    return dt.date(year, m, 1)


LOADED = dt.datetime(2025, 1, 1)


def worked_example() -> dict[str, list[dict]]:
    """Four sales in one country with known gross-to-net answers.

    Brands A and B share class c1 and sub-class 'narrow'; brand Z is not in
    the brand master. All values are made up for the tests.
    """
    def sale(sid, brand, m, paid, free, gross):
        return dict(sale_id=sid, brand_id=brand, country_id="US", sale_month=month(m),
                    paid_units_shipped=paid, free_sample_units_shipped=free,
                    gross_revenue=d(gross), net_price_per_unit=d("10.00"))

    market = []
    for m in (1, 2):
        for sub, branded, generic in (("narrow", 400, 600), ("other", 100, 900)):
            market.append(dict(molecule=f"{sub}-brand", therapeutic_class="c1", sub_class=sub, is_branded=True,
                               country_id="US", month=month(m), total_units=branded))
            market.append(dict(molecule=f"{sub}-generic", therapeutic_class="c1", sub_class=sub, is_branded=False,
                               country_id="US", month=month(m), total_units=generic))
    return {
        "raw_sales": [
            sale("w1", "A", 1, 100, 5, "1000.00"),
            sale("w2", "A", 2, 200, 0, "2000.00"),
            sale("w3", "B", 1, 50, 0, "500.00"),
            sale("w4", "Z", 1, 0, 10, "0.00"),
        ],
        "raw_rebates_govt": [
            dict(rebate_id="g1", sale_id="w1", brand_id="A", country_id="US", rebate_month=month(1),
                 govt_rebate_amount=d("180.00"), govt_rebate_pct_applied=d("0.1800")),
            dict(rebate_id="g2", sale_id="w2", brand_id="A", country_id="US", rebate_month=month(2),
                 govt_rebate_amount=d("360.00"), govt_rebate_pct_applied=d("0.1800")),
        ],
        "raw_rebates_commercial": [
            dict(rebate_id="c1", sale_id="w1", brand_id="A", country_id="US", rebate_month=month(1),
                 commercial_rebate_amount=d("70.00"), commercial_rebate_pct_applied=d("0.0700")),
            dict(rebate_id="c2", sale_id="w2", brand_id="A", country_id="US", rebate_month=month(2),
                 commercial_rebate_amount=d("140.50"), commercial_rebate_pct_applied=d("0.0703")),
        ],
        "raw_chargebacks_accrual": [
            dict(accrual_id="a1", sale_id="w1", brand_id="A", country_id="US", sale_month=month(1),
                 chargeback_accrued=d("30.00")),
            dict(accrual_id="a2", sale_id="w2", brand_id="A", country_id="US", sale_month=month(2),
                 chargeback_accrued=d("60.00")),
        ],
        "raw_chargebacks_actual": [
            dict(receipt_id="r1", sale_id="w1", brand_id="A", country_id="US", original_sale_month=month(1),
                 receipt_month=month(2), chargeback_actual=d("33.00"), variance_vs_accrual=d("3.00"),
                 loaded_at=LOADED),
            dict(receipt_id="r2", sale_id="w2", brand_id="A", country_id="US", original_sale_month=month(2),
                 receipt_month=month(4), chargeback_actual=d("57.00"), variance_vs_accrual=d("-3.00"),
                 loaded_at=LOADED),
        ],
        "raw_distributor_sellthrough": [
            dict(sellthrough_id="t1", sale_id="w1", brand_id="A", country_id="US", month=month(1),
                 units_shipped_to_distributor=100, units_sold_to_pharmacy=90, units_in_distributor_inventory=10),
            dict(sellthrough_id="t2", sale_id="w2", brand_id="A", country_id="US", month=month(2),
                 units_shipped_to_distributor=200, units_sold_to_pharmacy=205, units_in_distributor_inventory=5),
        ],
        "raw_returns": [
            dict(return_id="x1", sale_id="w1", brand_id="A", country_id="US", original_sale_month=month(1),
                 return_month=month(2), return_units=2, return_value=d("20.00"), loaded_at=LOADED),
            dict(return_id="x2", sale_id="w1", brand_id="A", country_id="US", original_sale_month=month(1),
                 return_month=month(3), return_units=1, return_value=d("10.00"), loaded_at=LOADED),
        ],
        "raw_market_units": market,
        "finance_gl": [
            dict(brand_id="A", country_id="US", gl_month="2024-01-01", gl_gross_revenue=d("1000.00"),
                 gl_net_revenue=d("700.00")),
            dict(brand_id="A", country_id="US", gl_month="2024-02-01", gl_gross_revenue=d("2000.00"),
                 gl_net_revenue=d("1400.00")),
            dict(brand_id="Z", country_id="US", gl_month="2024-01-01", gl_gross_revenue=d("0.00"),
                 gl_net_revenue=d("0.00")),
        ],
        "brand_lookup": [
            dict(brand_id="A", brand_name="Alpha", therapeutic_class="c1", sub_class="narrow", molecule="alphamab"),
            dict(brand_id="B", brand_name="Beta", therapeutic_class="c1", sub_class="narrow", molecule="betamab"),
        ],
        "country_lookup": [
            dict(country_id="US", country_name="United States", currency="USD", region="North America"),
        ],
        "contract_terms": [
            dict(brand_id="A", net_price=d("10.00"), govt_pct=d("0.1800"), comm_pct=d("0.0700"), cback_pct=d("0.0300")),
        ],
    }
