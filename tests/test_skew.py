"""Splitting hot sale ids gives exactly the rows of the plain join chain."""

from __future__ import annotations

import collections
import copy

from conftest import data_dir
from revgov.operators.joins import sale_components
from revgov.sources.tables import RawTables
from tables import d, worked_example, write_tables


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def components(t, **split):
    return sale_components(
        t.sales, t.rebates_govt, t.rebates_commercial, t.chargebacks_accrual, t.returns, t.sellthrough, **split
    )


def test_split_matches_plain_chain_on_dirty_tables(spark):
    t = RawTables(spark, data_dir("odd"))
    plain = rows(components(t, hot_sale_rows=None))
    # Every repeated sale id counts as hot here.
    assert rows(components(t, hot_sale_rows=1, salt_buckets=4)) == plain


def test_a_sale_copied_many_times_is_split(spark, scratch):
    tables = copy.deepcopy(worked_example())
    # Made-up resent files: sale w1 arrives 60 times, with a second rebate row.
    tables["raw_sales"] += [dict(tables["raw_sales"][0]) for _ in range(59)]
    tables["raw_rebates_govt"].append(dict(tables["raw_rebates_govt"][0], rebate_id="g1-R1", govt_rebate_amount=d("1.00")))
    t = RawTables(spark, write_tables(spark, scratch, tables))
    plain = components(t, hot_sale_rows=None)
    split = components(t, hot_sale_rows=10, salt_buckets=8)
    assert rows(split) == rows(plain)
    assert split.where("sale_id = 'w1'").count() == 120


def test_a_sale_with_many_rebate_rows_is_split(spark, scratch):
    tables = copy.deepcopy(worked_example())
    # Made-up resent files: 60 rebate rows for sale w1, and 20 for its accrual.
    tables["raw_rebates_govt"] += [
        dict(tables["raw_rebates_govt"][0], rebate_id=f"g1-R{i}", govt_rebate_amount=d(f"{i}.00")) for i in range(59)
    ]
    tables["raw_chargebacks_accrual"] += [dict(tables["raw_chargebacks_accrual"][0]) for _ in range(19)]
    t = RawTables(spark, write_tables(spark, scratch, tables))
    plain = components(t, hot_sale_rows=None)
    for buckets in (8, 100):  # with 100, some parts get no rebate row
        split = components(t, hot_sale_rows=10, salt_buckets=buckets, mark_repeats=True)
        assert rows(split.select(plain.columns)) == rows(plain)
        hot = split.where("sale_id = 'w1'")
        assert hot.count() == 60 * 20 and hot.where("sale_repeats").count() == 60 * 20
        assert hot.select("_salt").distinct().count() >= 8


def test_hot_keys_are_exactly_the_ids_over_the_threshold(spark):
    from pyspark.sql import functions as F

    from revgov.operators.skew import hot_keys

    sales = RawTables(spark, data_dir("odd")).sales
    assert hot_keys([sales], "sale_id", sales.count()) is None
    found = {r.sale_id for r in hot_keys([sales], "sale_id", 1).collect()}
    repeated = {r.sale_id for r in sales.groupBy("sale_id").count().where(F.col("count") > 1).collect()}
    assert found == repeated and found
