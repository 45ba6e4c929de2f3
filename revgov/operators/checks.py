"""Data checks on the governed fact and the ledger reconciliation.

Each check returns its violations as a DataFrame; an empty result passes.
:func:`check_suite` reduces the twelve standard checks to one row each, and
:func:`assert_suite_passed` turns a failing suite into an exception for
schedulers that stop on failure.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.operators.aggregates import net_revenue_by_ledger_grain
from revgov.operators.joins import REPEATS, join_ledger
from revgov.operators.sizing import broadcast_if_small

# Fact columns that must never be NULL.
REQUIRED_FACT_COLUMNS = (
    "sale_id",
    "brand_id",
    "country_id",
    "sale_month",
    "gross_revenue",
    "net_revenue",
    "units_sold",
    "market_share_pct_sub_class",
)

DEFAULT_TOLERANCE = Decimal("0.02")

log = logging.getLogger("revgov.checks")


class CheckSuiteFailed(AssertionError):
    """At least one data check found violations."""


def check_not_null(fact: DataFrame, columns=REQUIRED_FACT_COLUMNS) -> DataFrame:
    """One row per (fact row, checked column) where that column is NULL.

    A single pass over the fact: each row emits the names of its NULL
    columns, so a row with two NULLs gives two rows.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    failing = F.explode(F.filter(names, lambda name: name.isNotNull())).alias("column_name")
    return fact.select(failing, "sale_id", "brand_id", "country_id", "sale_month")


def check_unique(fact: DataFrame, column: str = "sale_id") -> DataFrame:
    """Non-NULL values found on more than one row, with their row counts.

    A stored fact marks the rows of repeated sales, so only those are counted.
    """
    marked = column == "sale_id" and REPEATS in fact.columns
    return (
        fact.where(F.col(REPEATS) if marked else F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(fact: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Values of each column outside its accepted list, with fact row counts.

    ``accepted`` maps a fact column to a one-column DataFrame of accepted
    values (for example the brand master's ids). Values compare exactly and
    NULLs are not reported. The fact is read once: each row is unpivoted to
    (column_name, value) pairs, counted, and anti-joined to the accepted
    pairs, so only distinct values ever reach the join.
    """
    columns = list(accepted)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("p")
    counted = (
        fact.select(pairs)
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    allowed = None
    for column, values in accepted.items():
        part = values.select(F.lit(column).alias("column_name"), F.col(values.columns[0]).cast("string").alias("value"))
        allowed = part if allowed is None else allowed.unionByName(part)
    allowed = broadcast_if_small(allowed.where(F.col("value").isNotNull()).distinct())
    return counted.join(allowed, ["column_name", "value"], "left_anti").select("column_name", "value", "n_rows")


def reconcile_with_ledger(fact: DataFrame, ledger: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Cells whose governed net revenue is more than ``tolerance`` off the ledger.

    The test is exact: ``abs(governed - ledger) > tolerance * ledger`` with a
    positive ledger figure, so exactly 2% passes. Cells with a ledger figure of
    0, NULL or below 0 pass, and cells missing from either side are never
    reported. ``variance_pct`` is a fraction, not a percentage.
    """
    compared = join_ledger(net_revenue_by_ledger_grain(fact), ledger)
    governed, booked = F.col("governed_net_revenue"), F.col("gl_net_revenue")
    limit = F.lit(Decimal(tolerance)) * booked
    return compared.where((booked > 0) & (F.abs(governed - booked) > limit))


def check_suite(
    fact: DataFrame,
    brand_ids: DataFrame,
    country_ids: DataFrame,
    ledger: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """The twelve standard checks as (check, column, failures, passed) rows.

    Pass a stored or checkpointed fact: the suite reads it four times.
    """
    null_counts = fact.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_FACT_COLUMNS]
    ).select(
        F.explode(
            F.array(*[
                F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column"), F.col(c).alias("failures"))
                for c in REQUIRED_FACT_COLUMNS
            ])
        ).alias("r")
    ).select("r.*")
    unique = check_unique(fact).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("check"), F.lit("sale_id").alias("column"), "failures"
    )
    outside = check_accepted_values(fact, {"brand_id": brand_ids, "country_id": country_ids})
    accepted_parts = []
    for column in ("brand_id", "country_id"):
        accepted_parts.append(
            outside.where(F.col("column_name") == column).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("accepted_values").alias("check"), F.lit(column).alias("column"), "failures"
            )
        )
    reconcile = reconcile_with_ledger(fact, ledger, tolerance).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("reconcile_with_ledger").alias("check"), F.lit("net_revenue").alias("column"), "failures"
    )
    suite = null_counts
    for part in (unique, *accepted_parts, reconcile):
        suite = suite.unionByName(part)
    return suite.select("check", "column", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def assert_suite_passed(suite: DataFrame) -> None:
    """Raise :class:`CheckSuiteFailed` when any check of a suite failed."""
    failed = suite.where(~F.col("passed")).select("check", "column", "failures").collect()
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['failures']}" for r in failed)
        raise CheckSuiteFailed(f"data checks failed: {detail}")


def run_check_suite(suite: DataFrame) -> tuple[DataFrame, bool]:
    """Evaluate a suite once and report its overall result.

    Returns the twelve result rows as a small DataFrame and whether every
    check passed; a failing suite is logged at WARNING with each failing
    check, a passing one at INFO.
    """
    rows = suite.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['failures']}" for r in failed)
        log.warning("data checks failed: %d of %d: %s", len(failed), len(rows), detail)
    else:
        log.info("all %d data checks passed", len(rows))
    return suite.sparkSession.createDataFrame(rows, suite.schema), not failed


def ledger_coverage_gaps(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cells that the reconciliation cannot check.

    A full outer join of governed net revenue per cell with the ledger rows:
    ``side`` is 'ledger_only' for ledger rows without a governed cell,
    'governed_only' for governed cells the ledger lacks, and 'no_basis' for cells
    on both sides whose ledger figure is NULL, zero or negative or whose
    governed figure is NULL. Together with
    :func:`reconcile_with_ledger` every cell is either compared or listed.
    """
    governed = net_revenue_by_ledger_grain(fact).select(
        F.col("brand_id").alias("_g_brand"), F.col("country_id").alias("_g_country"),
        F.col("sale_month").alias("_g_month"), "governed_net_revenue",
    )
    booked = ledger.select(
        F.col("brand_id").alias("_l_brand"), F.col("country_id").alias("_l_country"),
        F.col("gl_month").alias("_l_month"), "gl_net_revenue",
    )
    same_cell = (
        (governed["_g_brand"] == booked["_l_brand"])
        & (governed["_g_country"] == booked["_l_country"])
        & (governed["_g_month"] == booked["_l_month"])
    )
    joined = governed.join(booked, same_cell, "full_outer")
    ledger_only = F.col("_g_brand").isNull() & F.col("_g_country").isNull() & F.col("_g_month").isNull()
    governed_only = F.col("_l_brand").isNull() & F.col("_l_country").isNull() & F.col("_l_month").isNull()
    no_basis = ~F.coalesce(F.col("gl_net_revenue") > 0, F.lit(False)) | F.col("governed_net_revenue").isNull()
    return joined.where(ledger_only | governed_only | no_basis).select(
        F.coalesce("_g_brand", "_l_brand").alias("brand_id"),
        F.coalesce("_g_country", "_l_country").alias("country_id"),
        F.coalesce("_g_month", "_l_month").alias("month"),
        F.when(ledger_only, F.lit("ledger_only")).when(governed_only, F.lit("governed_only")).otherwise(F.lit("no_basis")).alias("side"),
        "governed_net_revenue",
        "gl_net_revenue",
    )
