"""Streaming totals: late files still count, restarts neither lose nor repeat rows."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from conftest import data_dir
import pytest

from revgov.operators.accounting import inventory_rollforward
from revgov.operators.aggregates import chargebacks_by_receipt_month, returns_by_return_month
from revgov.sources.partitioned import PartitionedTable
from revgov.sources.tables import scan_raw_table, table_path
from revgov.streaming import stream_chargebacks_by_receipt_month, stream_returns_by_return_month, stream_stock_balances


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def land(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(table_path(folder, name))


def test_claims_arriving_late_update_their_receipt_month(spark, scratch):
    name = "raw_chargebacks_actual"
    claims = scan_raw_table(spark, table_path(data_dir("odd"), name), name)
    source = f"{scratch}/in"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # First the claims loaded in 2024, then everything later, including claims
    # for early receipt months that were loaded months afterwards.
    early = claims.where(F.col("loaded_at") < F.lit("2025-01-01"))
    late = claims.where(~(F.col("loaded_at") < F.lit("2025-01-01")) | F.col("loaded_at").isNull())
    land(early, source, name)
    got = stream_chargebacks_by_receipt_month(spark, source, out, ckpt)
    assert rows(got) == rows(chargebacks_by_receipt_month(early))
    land(late, source, name)
    got = stream_chargebacks_by_receipt_month(spark, source, out, ckpt)
    assert rows(got) == rows(chargebacks_by_receipt_month(claims))
    # A restart with nothing new leaves the totals as they are.
    got = stream_chargebacks_by_receipt_month(spark, source, out, ckpt)
    assert rows(got) == rows(chargebacks_by_receipt_month(claims))


def test_returns_stream_counts_repeated_files(spark, scratch):
    name = "raw_returns"
    returns = scan_raw_table(spark, table_path(data_dir("odd"), name), name)
    source = f"{scratch}/in"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    land(returns, source, name)
    # The same returns sent again in a second file count again, as a repeated row would.
    land(returns.where(F.col("return_month") == F.lit("2024-03-01")), source, name)
    got = stream_returns_by_return_month(spark, source, out, ckpt, max_files_per_trigger=1)
    landed = spark.read.parquet(table_path(source, name))
    assert rows(got) == rows(returns_by_return_month(landed))


def test_stream_reads_a_single_file_table(spark, scratch):
    # The input folders store each table as one Parquet file.
    got = stream_returns_by_return_month(spark, data_dir("odd"), f"{scratch}/out", f"{scratch}/ckpt")
    expected = returns_by_return_month(scan_raw_table(spark, table_path(data_dir("odd"), "raw_returns"), "raw_returns"))
    assert rows(got) == rows(expected)


class Stop(Exception):
    """Raised to simulate a sink stopped part way through a batch."""


@pytest.mark.parametrize("stop_in", ["stage", "publish"])
def test_stream_restart_after_a_failed_batch(spark, scratch, monkeypatch, stop_in):
    name = "raw_returns"
    returns = scan_raw_table(spark, table_path(data_dir("odd"), name), name)
    source = f"{scratch}/in"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = returns.where(F.col("loaded_at") < F.lit("2025-01-01"))
    land(first, source, name)
    stream_returns_by_return_month(spark, source, out, ckpt)
    land(returns.where(~(F.col("loaded_at") < F.lit("2025-01-01"))), source, name)
    original = getattr(PartitionedTable, stop_in)

    def stop(self, *args, **kwargs):
        if stop_in == "stage":
            original(self, *args, **kwargs)
        raise Stop()

    monkeypatch.setattr(PartitionedTable, stop_in, stop)
    with pytest.raises(Exception):
        stream_returns_by_return_month(spark, source, out, ckpt)
    monkeypatch.undo()
    got = stream_returns_by_return_month(spark, source, out, ckpt)
    assert rows(got) == rows(returns_by_return_month(returns))


def test_late_movements_change_only_later_months(spark, scratch, monkeypatch):
    name = "raw_distributor_sellthrough"
    movements = scan_raw_table(spark, table_path(data_dir("odd"), name), name)
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    # Late: some movements of summer 2024, and all from 2025 on.
    is_late = (F.col("month") >= "2025-01-01") | ((F.col("month") >= "2024-06-01") & F.col("sale_id").rlike("[05]$|A"))
    late = F.coalesce(is_late, F.lit(False))
    land(movements.where(~late), source, name)
    got = stream_stock_balances(spark, source, out, ckpt)
    assert rows(got) == rows(inventory_rollforward(movements.where(~late)))
    early_files = sorted(set(got.where(F.col("month") < "2024-06-01").select(F.input_file_name()).toPandas().iloc[:, 0]))
    assert early_files

    # The job stops after it has stored the late movements, before the stream notes that.
    land(movements.where(late), source, name)
    publish = PartitionedTable.publish

    def stop(self):
        publish(self)
        raise Stop()

    monkeypatch.setattr(PartitionedTable, "publish", stop)
    with pytest.raises(Exception):
        stream_stock_balances(spark, source, out, ckpt)
    monkeypatch.undo()
    got = stream_stock_balances(spark, source, out, ckpt)
    assert rows(got) == rows(inventory_rollforward(movements))
    assert early_files == sorted(set(got.where(F.col("month") < "2024-06-01").select(F.input_file_name()).toPandas().iloc[:, 0]))
