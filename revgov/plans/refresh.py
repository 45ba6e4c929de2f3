"""Incremental refreshes as late returns and chargeback claims are loaded.

A stored table is partitioned by ``sale_month``. Each run takes the rows
loaded after the last committed cut-off and at most the new cut-off T, finds
the sales (or cells) they touch, recomputes those sales' figures from every
row loaded up to T, and rewrites only the month partitions that hold them.
Unaffected sales are copied unchanged; unaffected months are not touched.

Restart safety. The partitions are replaced through
:class:`revgov.sources.partitioned.PartitionedTable` (stage, mark, replace),
then T is appended to the commit log. Recomputing from absolute totals makes
staging repeatable; a run that finds staged content newer than the last
commit finishes that update before anything else. No row is counted twice
or lost, whatever step a run stops at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revgov.functions import pct, to_double, z
from revgov.operators.aggregates import chargebacks_by_receipt_month, returns_by_booking_month
from revgov.operators.divergence import IDENTITY, chargeback_timing_figures
from revgov.operators.governed import FACT_COLUMNS, FACT_SCHEMA
from revgov.operators.sizing import broadcast_if_small
from revgov.plans import build
from revgov.schemas import MONEY_SUM
from revgov.sources.partitioned import PartitionedTable, path_exists
from revgov.sources.tables import RawTables

# Cut-offs are kept as ISO text: JSON timestamps lose the microseconds.
_LOG_SCHEMA = T.StructType([T.StructField("cutoff", T.StringType())])


class CutoffLog:
    """The committed cut-offs of one stored table."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.commits = f"{store_dir}/_commits"

    def last_cutoff(self) -> dt.datetime | None:
        if not path_exists(self.spark, self.commits):
            return None
        rows = self.spark.read.schema(_LOG_SCHEMA).json(self.commits).collect()
        return max((dt.datetime.fromisoformat(r.cutoff) for r in rows if r.cutoff), default=None)

    def commit(self, cutoff: dt.datetime) -> None:
        self.spark.createDataFrame([(_token(cutoff),)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.commits)


def _token(cutoff: dt.datetime) -> str:
    return cutoff.isoformat()


def _run(
    spark: SparkSession,
    store_dir: str,
    cutoff: dt.datetime,
    schema: T.StructType,
    full_build,
    affected_update,
) -> None:
    """The commit protocol shared by both refreshes."""
    table = PartitionedTable(spark, f"{store_dir}/table", schema, "sale_month")
    log = CutoffLog(spark, store_dir)
    last = log.last_cutoff()
    staged = table.staged_token()
    if staged is not None and (last is None or dt.datetime.fromisoformat(staged) > last):
        # A previous run stopped after staging: finish it first.
        table.replace(staged)
        last = dt.datetime.fromisoformat(staged)
        log.commit(last)
    if last is not None and cutoff <= last:
        return
    if last is None:
        table.replace(_token(cutoff), lambda: full_build(cutoff))
    else:
        table.replace(_token(cutoff), lambda: affected_update(table.read(), last, cutoff))
    log.commit(cutoff)


def _months_holding(current: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """All stored rows of the months that hold at least one affected key.

    The months are found once and named in the filter, so other months' partitions are
    not read. There are as many as calendar months with sales, however much data there is.
    """
    months = current.join(keys, on, "left_semi").select("sale_month").distinct().collect()
    return current.where(F.col("sale_month").isin([row[0] for row in months]))


def refresh_fact_late_returns(spark: SparkSession, source_dir: str, store_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Bring the stored fact up to returns loaded at or before ``cutoff``.

    The first run builds the fact with returns loaded up to the cut-off. Later
    runs upsert the sales that received returns since the last committed
    cut-off. Afterwards the stored fact equals a full build over returns
    loaded up to ``cutoff``. Returns the stored fact in its 24-column layout.
    """
    t = RawTables(spark, source_dir)
    loaded = F.col("loaded_at")
    schema = FACT_SCHEMA

    def full_build(until: dt.datetime) -> DataFrame:
        return build.fact(t, t.returns.where(loaded <= F.lit(until)))

    def affected_update(current: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
        arrived = t.returns.where((loaded > F.lit(since)) & (loaded <= F.lit(until)))
        touched = arrived.select("sale_id").distinct()
        totals = returns_by_booking_month(
            t.returns.where(loaded <= F.lit(until)).join(touched, "sale_id", "left_semi")
        ).select(
            F.col("sale_id").alias("_sid"),
            F.col("total_return_value").alias("_value"),
            F.col("total_return_units").alias("_units"),
            F.lit(True).alias("_hit"),
        )
        rows = _months_holding(current, touched, ["sale_id"])
        rows = rows.join(totals, rows["sale_id"] == totals["_sid"], "left")
        hit = F.col("_hit").isNotNull()
        returns_value = F.when(hit, z("_value").cast(MONEY_SUM)).otherwise(F.col("returns_on_booking_month"))
        returns_units = F.when(hit, z("_units").cast("bigint")).otherwise(F.col("return_units"))
        deductions = (
            F.col("govt_rebate_amount") + F.col("commercial_rebate_amount") + F.col("chargeback_accrued")
            + F.col("returns_on_booking_month")
        ).cast(MONEY_SUM)
        updated = rows.withColumn("returns_on_booking_month", returns_value).withColumn("return_units", returns_units)
        updated = updated.withColumn("total_deductions", deductions).withColumn(
            "net_revenue", (F.col("gross_revenue") - F.col("total_deductions")).cast(MONEY_SUM)
        ).withColumn("net_revenue_margin_pct", to_double(pct("net_revenue", "gross_revenue", 2)))
        return updated.select(FACT_COLUMNS)

    _run(spark, store_dir, cutoff, schema, full_build, affected_update)
    return PartitionedTable(spark, f"{store_dir}/table", schema, "sale_month").read().select(FACT_COLUMNS)


TIMING_COLUMNS = [*IDENTITY, "s2_accrual_basis", "s2_cash_basis", "s2_variance_pct"]


def refresh_chargeback_timing_late_receipts(
    spark: SparkSession, source_dir: str, store_dir: str, cutoff: dt.datetime
) -> DataFrame:
    """Bring the stored chargeback-timing rows up to claims loaded by ``cutoff``.

    Later runs add newly loaded claims to the cash-basis totals of their
    brand, country and receipt month and update only the sales in those
    cells. Afterwards the stored rows equal the scenario computed over claims
    loaded up to ``cutoff``. Returns the stored rows.
    """
    t = RawTables(spark, source_dir)
    loaded = F.col("loaded_at")
    figures = chargeback_timing_figures()

    def scenario(rows: DataFrame) -> DataFrame:
        base = (F.col("gross_revenue") - F.col("govt_rebate") - F.col("commercial_rebate")).cast(MONEY_SUM)
        return rows.select(
            *IDENTITY,
            figures["s2_accrual_basis"].alias("s2_accrual_basis"),
            figures["s2_cash_basis"].alias("s2_cash_basis"),
            to_double(figures["s2_variance_pct"]).alias("s2_variance_pct"),
            base.alias("cash_base"),
        )

    def full_build(until: dt.datetime) -> DataFrame:
        rows = build.with_event_period(build.components(t), t, t.chargebacks_actual.where(loaded <= F.lit(until)))
        return scenario(rows)

    schema = full_build(dt.datetime(1970, 1, 1)).schema

    def affected_update(current: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
        arrived = t.chargebacks_actual.where((loaded > F.lit(since)) & (loaded <= F.lit(until)))
        cells = arrived.select(
            "brand_id", "country_id", F.col("receipt_month").alias("sale_month")
        ).distinct()
        claims = t.chargebacks_actual.where(loaded <= F.lit(until)).join(
            cells.withColumnRenamed("sale_month", "receipt_month"), ["brand_id", "country_id", "receipt_month"], "left_semi"
        )
        cash = chargebacks_by_receipt_month(claims).select(
            F.col("brand_id").alias("_b"),
            F.col("country_id").alias("_c"),
            F.col("cash_month").alias("_m"),
            F.col("chargeback_cash_this_month").alias("_cash"),
        )
        touched = cells.select(
            F.col("brand_id").alias("_b"), F.col("country_id").alias("_c"), F.col("sale_month").alias("_m"),
            F.lit(True).alias("_hit"),
        )
        rows = _months_holding(current, cells, ["brand_id", "country_id", "sale_month"])
        keys = (rows["brand_id"] == touched["_b"]) & (rows["country_id"] == touched["_c"]) & (rows["sale_month"] == touched["_m"])
        rows = rows.join(broadcast_if_small(touched), keys, "left").drop("_b", "_c", "_m")
        cash_keys = (rows["brand_id"] == cash["_b"]) & (rows["country_id"] == cash["_c"]) & (rows["sale_month"] == cash["_m"])
        rows = rows.join(cash, cash_keys, "left")
        hit = F.col("_hit").isNotNull()
        new_cash = (F.col("cash_base") - z("_cash")).cast(MONEY_SUM)
        cash_basis = F.when(hit, new_cash).otherwise(F.col("s2_cash_basis"))
        accrual = F.col("s2_accrual_basis")
        updated = rows.withColumn("s2_cash_basis", cash_basis).withColumn(
            "s2_variance_pct",
            F.when(hit, to_double(pct(F.abs(accrual - F.col("s2_cash_basis")), accrual, 1))).otherwise(
                F.col("s2_variance_pct")
            ),
        )
        return updated.select(*IDENTITY, "s2_accrual_basis", "s2_cash_basis", "s2_variance_pct", "cash_base")

    _run(spark, store_dir, cutoff, schema, full_build, affected_update)
    return PartitionedTable(spark, f"{store_dir}/table", schema, "sale_month").read().select(TIMING_COLUMNS)
