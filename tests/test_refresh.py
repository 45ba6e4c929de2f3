"""Incremental refreshes equal a full rebuild as of each cut-off, also after a stop."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from revgov.operators.divergence import divergence_chargeback_timing
from revgov.plans import build, refresh
from revgov.sources.partitioned import PartitionedTable
from revgov.sources.tables import RawTables

CUTOFFS = [dt.datetime(2024, 9, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 3, 1), dt.datetime(2027, 1, 1)]


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def expected_fact(spark, cutoff):
    t = RawTables(spark, data_dir("odd"))
    return rows(build.fact(t, t.returns.where(F.col("loaded_at") <= F.lit(cutoff))))


def expected_timing(spark, cutoff):
    t = RawTables(spark, data_dir("odd"))
    receipts = t.chargebacks_actual.where(F.col("loaded_at") <= F.lit(cutoff))
    return rows(divergence_chargeback_timing(build.with_event_period(build.components(t), t, receipts)))


class Stop(Exception):
    """Raised to simulate a job stopped part way."""


def test_fact_refresh_matches_full_build_at_each_cutoff(spark, scratch):
    for cutoff in CUTOFFS:
        got = refresh.refresh_fact_late_returns(spark, data_dir("odd"), scratch, cutoff)
        assert rows(got) == expected_fact(spark, cutoff)
    # Each month of this small table is one file, however many tasks made its rows.
    files = got.select("sale_month", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("sale_month").count().where("count > 1").count() == 0


@pytest.mark.parametrize("stop_at", ["replace", "commit"])
def test_fact_refresh_resumes_after_a_stop(spark, scratch, monkeypatch, stop_at):
    folder = data_dir("odd")
    refresh.refresh_fact_late_returns(spark, folder, scratch, CUTOFFS[0])
    if stop_at == "replace":
        monkeypatch.setattr(PartitionedTable, "publish", lambda *a, **k: (_ for _ in ()).throw(Stop()))
    else:
        monkeypatch.setattr(refresh.CutoffLog, "commit", lambda *a, **k: (_ for _ in ()).throw(Stop()))
    with pytest.raises(Stop):
        refresh.refresh_fact_late_returns(spark, folder, scratch, CUTOFFS[1])
    monkeypatch.undo()
    # Rerun at the same cut-off, then move on: nothing is lost or counted twice.
    got = refresh.refresh_fact_late_returns(spark, folder, scratch, CUTOFFS[1])
    assert rows(got) == expected_fact(spark, CUTOFFS[1])
    got = refresh.refresh_fact_late_returns(spark, folder, scratch, CUTOFFS[3])
    assert rows(got) == expected_fact(spark, CUTOFFS[3])


def test_stop_then_larger_cutoff_finishes_pending_run_first(spark, scratch, monkeypatch):
    folder = data_dir("odd")
    refresh.refresh_chargeback_timing_late_receipts(spark, folder, scratch, CUTOFFS[0])
    monkeypatch.setattr(PartitionedTable, "publish", lambda *a, **k: (_ for _ in ()).throw(Stop()))
    with pytest.raises(Stop):
        refresh.refresh_chargeback_timing_late_receipts(spark, folder, scratch, CUTOFFS[1])
    monkeypatch.undo()
    got = refresh.refresh_chargeback_timing_late_receipts(spark, folder, scratch, CUTOFFS[2])
    assert rows(got) == expected_timing(spark, CUTOFFS[2])


def test_timing_refresh_matches_full_build_at_each_cutoff(spark, scratch):
    for cutoff in CUTOFFS:
        got = refresh.refresh_chargeback_timing_late_receipts(spark, data_dir("odd"), scratch, cutoff)
        assert rows(got) == expected_timing(spark, cutoff)


def test_older_cutoff_changes_nothing(spark, scratch):
    folder = data_dir("odd")
    first = rows(refresh.refresh_chargeback_timing_late_receipts(spark, folder, scratch, CUTOFFS[2]))
    again = rows(refresh.refresh_chargeback_timing_late_receipts(spark, folder, scratch, CUTOFFS[1]))
    assert first == again


def test_cutoff_without_new_rows_keeps_the_table(spark, scratch):
    folder = data_dir("odd")
    late = [dt.datetime(2027, 1, 1), dt.datetime(2027, 6, 1)]  # nothing is loaded between them
    first = rows(refresh.refresh_fact_late_returns(spark, folder, scratch, late[0]))
    again = rows(refresh.refresh_fact_late_returns(spark, folder, scratch, late[1]))
    assert first == again == expected_fact(spark, late[1])
