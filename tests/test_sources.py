"""Typed reads: declared schemas, missing columns and malformed ledger months."""

from __future__ import annotations

import pytest

from conftest import data_dir
from revgov.schemas import RAW_SCHEMAS
from revgov.sources import MissingColumnError, RawTables, load_ledger, publish_views, scan_raw_table, table_path
from tables import worked_example, write_tables


def test_scan_casts_to_declared_schema(spark):
    df = scan_raw_table(spark, table_path(data_dir("odd"), "raw_sales"), "raw_sales")
    assert df.schema == RAW_SCHEMAS["raw_sales"]


def test_missing_column_fails(spark, scratch):
    path = f"{scratch}/raw_sales.parquet"
    spark.read.parquet(table_path(data_dir("odd"), "raw_sales")).drop("gross_revenue").write.parquet(path)
    with pytest.raises(MissingColumnError):
        scan_raw_table(spark, path, "raw_sales")


def test_unknown_table_name_fails(spark):
    with pytest.raises(ValueError):
        scan_raw_table(spark, table_path(data_dir("odd"), "raw_sales"), "raw_salez")


def test_ledger_month_is_typed(spark):
    ledger = load_ledger(spark, table_path(data_dir("odd"), "finance_gl"))
    assert dict(ledger.dtypes)["gl_month"] == "date"
    raw = spark.read.parquet(table_path(data_dir("odd"), "finance_gl"))
    assert ledger.count() == raw.count()


@pytest.mark.parametrize("bad", ["2024-13-01", "2024-1-01", "01/02/2024"])
def test_malformed_ledger_month_fails_the_job(spark, scratch, bad):
    tables = worked_example()
    tables["finance_gl"][0]["gl_month"] = bad
    write_tables(spark, scratch, tables)
    ledger = load_ledger(spark, table_path(scratch, "finance_gl"))
    with pytest.raises(Exception, match="malformed ledger month|CANNOT_PARSE"):
        ledger.collect()


def test_ledger_from_csv(spark, scratch):
    # A finance export with a trailing-space country id, made up for the test.
    path = f"{scratch}/gl.csv"
    with open(path, "w") as fh:
        fh.write("brand_id,country_id,gl_month,gl_gross_revenue,gl_net_revenue\n")
        fh.write("A,Us ,2024-01-01,100.00,90.50\n")
        fh.write("B,DE,2024-02-01,10.00,\n")
    rows = load_ledger(spark, path, fmt="csv").orderBy("brand_id").collect()
    assert [(r.country_id, str(r.gl_month), str(r.gl_net_revenue)) for r in rows] == [
        ("Us ", "2024-01-01", "90.50"), ("DE", "2024-02-01", "None"),
    ]


def test_ledger_csv_missing_column_fails(spark, scratch):
    path = f"{scratch}/gl.csv"
    with open(path, "w") as fh:
        fh.write("brand_id,country_id,gl_month,gl_gross_revenue\nA,US,2024-01-01,1.00\n")
    with pytest.raises(MissingColumnError):
        load_ledger(spark, path, fmt="csv")


def test_views_are_queryable_by_sql(spark):
    counts = {r.view_name: r.row_count for r in publish_views(spark, RawTables(spark, data_dir("odd"))).collect()}
    assert len(counts) == 7
    total = spark.sql("SELECT count(*) AS n FROM stg_sales WHERE total_units_shipped IS NOT NULL").first().n
    assert total <= counts["stg_sales"]
    raw = spark.read.parquet(table_path(data_dir("odd"), "raw_sales")).count()
    assert counts["stg_sales"] == raw
