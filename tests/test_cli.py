"""The command line runs named queries and fails the check command on bad data."""

from __future__ import annotations

from conftest import data_dir
from revgov.__main__ import main
from tables import worked_example, write_tables


def test_query_command_stores_the_result(spark, scratch):
    assert main(["query", "stg_sales", "--input", data_dir("odd"), "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(f"{data_dir('odd')}/raw_sales.parquet").count()


def test_unknown_query_is_refused(scratch):
    assert main(["query", "no_such_query", "--input", data_dir("odd"), "--output", f"{scratch}/out"]) == 2


def test_check_command_fails_on_bad_data(spark, scratch):
    # The worked example has a sale of an unknown brand, so checks fail.
    folder = write_tables(spark, scratch, worked_example())
    assert main(["check", "--input", folder]) == 1
