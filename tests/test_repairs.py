"""Stops and faults in stored tables, changed inputs, and hand-worked finance figures."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from revgov.functions.numeric import div_round
from revgov.operators.accounting import rebate_rate_drift
from revgov.operators.checks import ledger_coverage_gaps
from revgov.operators.reports import SCENARIO_SPREADS, divergence_by_brand
from revgov.plans import build, refresh
from revgov.sources.partitioned import PartitionedTable
from revgov.sources.tables import MissingColumnError, RawTables, scan_raw_table

MONTH = dt.date(2025, 3, 1)


def test_stop_while_staging_loses_nothing(spark, scratch, monkeypatch):
    folder = data_dir("odd")
    cutoffs = [dt.datetime(2025, 3, 1, 1, 2, 3, 456789), dt.datetime(2025, 9, 1, 1, 2, 3, 456789)]
    refresh.refresh_fact_late_returns(spark, folder, scratch, cutoffs[0])
    stage = PartitionedTable.stage

    def half(self, token, compute):
        # The rows of one month arrive and the job stops before the update is marked.
        part = compute().where(F.col("sale_month") == dt.date(2024, 5, 1))
        monkeypatch.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        stage(self, token, lambda: part)

    monkeypatch.setattr(PartitionedTable, "stage", half)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_fact_late_returns(spark, folder, scratch, cutoffs[1])
    monkeypatch.undo()
    got = refresh.refresh_fact_late_returns(spark, folder, scratch, cutoffs[1])
    t = RawTables(spark, folder)
    expected = build.fact(t, t.returns.where(F.col("loaded_at") <= F.lit(cutoffs[1])))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/t", spark.createDataFrame([], "a long, m date").schema, "m")
    assert table.read().count() == 0
    table.replace("one", lambda: spark.createDataFrame([(1, MONTH), (2, MONTH)], "a long, m date"))
    assert table.read().count() == 2
    for part in (tmp_path / "t").glob("m=*/*.parquet"):
        part.write_bytes(b"not a table")  # deliberately damaged for the test
    with pytest.raises(Exception, match="(?i)parquet"):
        table.replace("two", lambda: table.read())


def test_column_dropped_between_two_reads(spark, tmp_path):
    sales, path = spark.read.parquet(f"{data_dir('odd')}/raw_sales.parquet"), f"{tmp_path}/raw_sales.parquet"
    sales.write.parquet(path)
    assert scan_raw_table(spark, path, "raw_sales").count() == sales.count()
    sales.drop("gross_revenue").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnError):
        scan_raw_table(spark, path, "raw_sales")


def test_second_rebate_shows_in_the_booked_rate(spark):
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    sales = spark.createDataFrame([("S", "B", MONTH, money(1000))] * 2, "sale_id string, brand_id string, sale_month date, gross_revenue decimal(18,2)")
    govt = spark.createDataFrame([("1", "S", money(180)), ("1-R1", "S", money(180))], "rebate_id string, sale_id string, govt_rebate_amount decimal(18,2)")
    comm = govt.limit(0).withColumnRenamed("govt_rebate_amount", "commercial_rebate_amount")
    accruals = spark.createDataFrame([("a", "S", money(20))] * 2, "accrual_id string, sale_id string, chargeback_accrued decimal(18,2)")
    terms = spark.createDataFrame([("B", Decimal("0.18"), Decimal("0.1"), Decimal("0.02"))], "brand_id string, govt_pct decimal(9,4), comm_pct decimal(9,4), cback_pct decimal(9,4)")
    (row,) = rebate_rate_drift(sales, govt, comm, accruals, terms).collect()
    assert row.gross_revenue == 1000
    assert (row.effective_govt_pct, row.contract_govt_pct) == (36, 18)
    assert (row.effective_commercial_pct, row.effective_chargeback_pct) == (0, 2)


def test_every_ledger_cell_is_compared_or_listed(spark):
    fact = [("A", 100), ("B", 100), ("C", 100), ("D", None), ("E", 100)]
    ledger = [("A", 90), ("B", -5), ("C", None), ("D", 50), ("F", 70)]
    fact = spark.createDataFrame([(b, "US", MONTH, Decimal(n) if n else None) for b, n in fact], "brand_id string, country_id string, sale_month date, net_revenue decimal(38,2)")
    ledger = spark.createDataFrame([(b, "US", MONTH, Decimal(n) if n else None) for b, n in ledger], "brand_id string, country_id string, gl_month date, gl_net_revenue decimal(18,2)")
    got = {r.brand_id: r.side for r in ledger_coverage_gaps(fact, ledger).collect()}
    assert got == {"B": "no_basis", "C": "no_basis", "D": "no_basis", "E": "governed_only", "F": "ledger_only"}


def test_repeated_sale_counts_once_in_divergence(spark):
    columns = ", ".join(f"{c} double" for c in SCENARIO_SPREADS.values())
    rows = [("B", "Brand", "S1", *[10.0] * 5)] * 4 + [("B", "Brand", "S2", *[20.0] * 4, None)]
    got = {r.scenario: r for r in divergence_by_brand(spark.createDataFrame(rows, f"brand_id string, brand_name string, sale_id string, {columns}")).collect()}
    first, last = got[next(iter(SCENARIO_SPREADS))], got[list(SCENARIO_SPREADS)[-1]]
    assert (first.avg_variance, first.max_variance, first.sales_with_spread) == (15.0, 20.0, 2)
    assert (last.avg_variance, last.sales_with_spread) == (10.0, 1)


def test_extreme_ratios_are_exact(spark):
    pairs = [("9999999999999999.99", "0.01"), ("-9999999999999999.99", "0.03"), ("0.01", "9999999999999999.99"), ("90000000000000.00", "0.01")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "n decimal(18,2), d decimal(18,2)")
    for (a, b), row in zip(pairs, df.select(div_round(F.col("n") * 100, "d", 2).alias("x")).collect(), strict=True):
        n, d = int(Decimal(a) * 100), int(Decimal(b) * 100)
        whole = (2 * abs(n) * 10_000 + d) // (2 * d)
        assert row.x == Decimal(whole if n > 0 else -whole) / 100
