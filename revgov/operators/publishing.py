"""Certify fact rows before consumers see them, and roll metrics up for reporting tools."""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.functions import GRAINS, period_start
from revgov.operators.checks import (
    DEFAULT_TOLERANCE,
    REQUIRED_FACT_COLUMNS,
    check_accepted_values,
    check_unique,
    reconcile_with_ledger,
)
from revgov.operators.metrics import METRICS, check_request
from revgov.operators.sizing import broadcast_if_small

#: Product levels of the rollups; 'all' takes every product together.
ROLLUP_LEVELS = ("all", "therapeutic_class", "sub_class", "brand_id", "brand_name")


def _mark(rows: DataFrame, failing: DataFrame, columns: list[str], mark: str) -> DataFrame:
    """Add the boolean ``mark``: whether a row's ``columns`` are among the failing keys."""
    keys = broadcast_if_small(failing.select(*[F.col(c).alias(f"_{mark}_{c}") for c in columns], F.lit(True).alias(mark)).distinct())
    same = [rows[c] == keys[f"_{mark}_{c}"] for c in columns]
    return rows.join(keys, same, "left").select(*rows.columns, F.coalesce(mark, F.lit(False)).alias(mark))


def failed_checks(
    fact: DataFrame, brand_ids: DataFrame, country_ids: DataFrame, ledger: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Every fact row with ``failed_checks``, the names of the checks it fails.

    Names are joined by commas in a fixed order and the text is empty for a row
    that passes everything. All rows of a repeated sale fail the uniqueness
    check, and all rows of a cell that the ledger reconciliation reports fail
    that one. Pass a stored fact: it is read once for each check.
    """
    outside = check_accepted_values(fact, {"brand_id": brand_ids, "country_id": country_ids})
    rows = _mark(fact, check_unique(fact), ["sale_id"], "_repeated")
    for column in ("brand_id", "country_id"):
        unknown = outside.where(F.col("column_name") == column).select(F.col("value").alias(column))
        rows = _mark(rows, unknown, [column], f"_unknown_{column}")
    rows = _mark(rows, reconcile_with_ledger(fact, ledger, tolerance), ["brand_id", "country_id", "sale_month"], "_off_ledger")
    names = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_FACT_COLUMNS]
    names += [
        F.when(F.col("_repeated"), F.lit("unique:sale_id")),
        F.when(F.col("_unknown_brand_id"), F.lit("accepted_values:brand_id")),
        F.when(F.col("_unknown_country_id"), F.lit("accepted_values:country_id")),
        F.when(F.col("_off_ledger"), F.lit("reconcile_with_ledger")),
    ]
    return rows.select(*fact.columns, F.concat_ws(",", *names).alias("failed_checks"))


def metric_rollups(fact: DataFrame) -> DataFrame:
    """All seven summed metrics by product level, with and without country, at every grain.

    One row per group: ``dimension`` names the product level and
    ``dimension_value`` its value (NULL values form a group of their own).
    The fact is first summed to brands, countries and months, and these to each
    level's months. Those are dealt out by product, at most one row per country and
    month for each, so that all periods are summed where they are, without
    sending a copy of every row for each combination of country and grain. A country's
    months, the most numerous group, are complete by then and not summed again.
    """
    sums = [m for m in METRICS.values() if m.measure is not None]
    levels = ROLLUP_LEVELS[1:]
    cells = fact.groupBy(*levels, "country_id", period_start("sale_month", "month").alias("_month"))
    cells = cells.agg(*[m.expression() for m in sums])
    names = [m.name for m in sums]
    types = dict(cells.dtypes)
    totals = [F.sum(n).cast(types[n]).alias(n) for n in names]
    no_text = F.lit(None).cast("string")

    products = F.array(*[
        F.struct(F.lit(level).alias("dimension"), (no_text if level == "all" else F.col(level)).alias("dimension_value"))
        for level in ROLLUP_LEVELS
    ])
    months = cells.select(F.explode(products).alias("product"), "country_id", "_month", *names)
    months = months.select("product.*", "country_id", "_month", *names)
    product = ["dimension", "dimension_value"]
    months = months.groupBy(*product, "country_id", "_month").agg(*totals).repartition(*product)

    def period(by_country: bool, grain: str) -> Column:
        return F.struct(
            F.lit(by_country).alias("by_country"),
            (F.col("country_id") if by_country else no_text).alias("country_id"),
            F.lit(grain).alias("grain"),
            period_start("_month", grain).alias("metric_time"),
        )

    def with_period(column: Column) -> DataFrame:
        return months.select(*product, column.alias("period"), *names).select(*product, "period.*", *names)

    complete = (True, "month")
    others = [period(*p) for p in itertools.product((False, True), GRAINS) if p != complete]
    summed = with_period(F.explode(F.array(*others)))
    summed = summed.groupBy(*product, "by_country", "country_id", "grain", "metric_time").agg(*totals)
    return with_period(period(*complete)).unionByName(summed)


def metrics_from_rollups(
    rollups: DataFrame, metrics: list[str] | tuple[str, ...], group_by: list[str] | tuple[str, ...] = (), grain: str | None = "month"
) -> DataFrame | None:
    """What :func:`revgov.operators.metrics.query_metrics` gives, read from stored rollups.

    Rollups hold one product level at a time, with or without country, at every grain.
    Of those that have what is asked for, the smallest is read; without a grain that is
    the one by year. None if no rollup has it: two product levels at once, or sales.
    """
    check_request(metrics, group_by)
    levels = [d for d in group_by if d != "country_id"]
    if len(levels) > 1 or not set(levels) <= set(ROLLUP_LEVELS) or len(set(group_by)) < len(group_by):
        return None
    kept = (F.col("dimension") == (levels or ["all"])[0]) & (F.col("by_country") == ("country_id" in group_by))
    rows = rollups.where(kept & (F.col("grain") == (grain or "year")))
    if levels:
        rows = rows.withColumnRenamed("dimension_value", levels[0])
    times = [] if grain is None else ["metric_time"]
    # A sum of a summed metric is that metric; ratios are taken of the sums.
    sums = {m.measure: m.name for m in METRICS.values() if m.measure is not None}
    return rows.groupBy(*group_by, *times).agg(*[METRICS[m].expression(sums) for m in metrics])
