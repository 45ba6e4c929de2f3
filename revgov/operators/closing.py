"""Questions of the period close: ledger breaks, restated months, reserves and demand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgov.functions import month_index, utc_date, z
from revgov.operators.accounting import with_contract_accruals
from revgov.operators.governed import total_deductions_expr
from revgov.operators.sizing import broadcast_if_small
from revgov.schemas import MONEY_SUM

CELL = ["brand_id", "country_id", "sale_month"]
MISSING = ["missing_govt_rebate", "missing_commercial_rebate", "missing_chargeback"]


def missing_deductions(
    sales: DataFrame, rebates_govt: DataFrame, rebates_commercial: DataFrame, accruals: DataFrame, contract_terms: DataFrame
) -> DataFrame:
    """Sales rows with the contract accrual of each deduction for which the feeds know no amount, else 0."""
    feeds = (("govt", rebates_govt, "govt_rebate_amount"), ("comm", rebates_commercial, "commercial_rebate_amount"),
             ("cback", accruals, "chargeback_accrued"))
    known = None
    for name, feed, amount in feeds:
        part = feed.where(F.col(amount).isNotNull()).select("sale_id", *[F.lit(n == name).alias(n) for n, _, _ in feeds])
        known = part if known is None else known.unionByName(part)
    known = known.groupBy("sale_id").agg(*[F.max(n).alias(n) for n, _, _ in feeds])
    accrued = zip(MISSING, ("govt", "comm", "cback"), ("govt_rebate_accrued", "commercial_rebate_accrued", "chargeback_accrued"))
    return with_contract_accruals(sales, contract_terms).join(known, "sale_id", "left").select(
        *sales.columns,
        *[F.when(F.coalesce(flag, F.lit(False)), 0).otherwise(z(amount)).cast(MONEY_SUM).alias(name) for name, flag, amount in accrued],
    )


def explain_ledger_breaks(
    breaks: DataFrame,
    fact: DataFrame,
    sales: DataFrame,
    rebates_govt: DataFrame,
    rebates_commercial: DataFrame,
    accruals: DataFrame,
    contract_terms: DataFrame,
    tolerance: Decimal,
) -> DataFrame:
    """Each reported ledger break with the deductions that the feeds lack.

    ``breaks`` are rows of the ledger reconciliation. Where a sale has no known
    amount in a deduction feed, finance will have booked the contract rate, so
    that accrual is taken off the governed figure. ``extra_rows`` counts fact
    rows beyond one per sale; above 0, repeated rows distort the cell.
    ``explained`` tells whether the adjusted figure is within ``tolerance``.
    """
    cells = broadcast_if_small(breaks.select(CELL).distinct())
    missing = missing_deductions(
        sales.join(cells, CELL, "left_semi"), rebates_govt, rebates_commercial, accruals, contract_terms
    )
    lacking = missing.groupBy(CELL).agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in MISSING])
    # One row per sale before counting, so a repeated sale costs one row per task.
    per_sale = fact.join(cells, CELL, "left_semi").groupBy(*CELL, "sale_id").agg(F.count("*").alias("_rows"))
    extra = per_sale.groupBy(CELL).agg((F.sum("_rows") - F.count("sale_id")).alias("extra_rows"))
    adjusted = F.col("governed_net_revenue")
    for column in MISSING:
        adjusted = adjusted - F.col(column)
    off = F.abs(F.col("adjusted_net_revenue") - F.col("gl_net_revenue"))
    return breaks.join(lacking, CELL).join(extra, CELL).select(
        *CELL, "governed_net_revenue", "gl_net_revenue",
        *MISSING, adjusted.cast(MONEY_SUM).alias("adjusted_net_revenue"), "extra_rows",
    ).withColumn("explained", off <= F.lit(tolerance) * F.col("gl_net_revenue"))


def _join(rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where a NULL equals a NULL: rows without a country are a group of their own."""
    other = other.select(*[F.col(c).alias(f"_other_{c}") if c in keys else F.col(c) for c in other.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in keys]
    return rows.join(other, same, how).drop(*[f"_other_{c}" for c in keys])


def period_close_restatements(components: DataFrame, returns: DataFrame) -> DataFrame:
    """Net revenue per country and sale month as known at each later month end.

    ``components`` are sale components without returns. Every return is charged
    to its sale's month from the close of the UTC month in which it was loaded,
    once for each component row of the sale, as in the governed fact. Closes run
    from the sale month to the last month in which any return was loaded.
    """
    net = (F.col("gross_revenue") - total_deductions_expr()).cast(MONEY_SUM)
    per_sale = components.groupBy("sale_id", "country_id", "sale_month").agg(
        F.sum(net).cast(MONEY_SUM).alias("net"), F.count("gross_revenue").alias("counted")
    )
    loaded = F.trunc(utc_date("loaded_at"), "month")
    late = returns.groupBy("sale_id", loaded.alias("loaded_month")).agg(F.sum("return_value").alias("value"))
    last = late.agg(F.max("loaded_month")).first()[0]
    charged = per_sale.join(late, "sale_id").groupBy(
        "country_id", "sale_month", F.greatest("sale_month", "loaded_month").alias("close_month")
    ).agg(F.sum(F.col("value") * F.col("counted")).cast(MONEY_SUM).alias("charged"))
    end = F.greatest("sale_month", F.lit(last).cast("date"))
    closes = per_sale.groupBy("country_id", "sale_month").agg(F.sum("net").cast(MONEY_SUM).alias("net"))
    closes = closes.withColumn("close_month", F.explode(F.sequence("sale_month", end, F.expr("interval 1 month"))))
    # At most one row per close of one country and sale month is in a window.
    by_close = Window.partitionBy("country_id", "sale_month").orderBy("close_month")
    rows = _join(closes, charged, ["country_id", "sale_month", "close_month"], "left")
    rows = rows.withColumn("net_revenue", (F.col("net") - F.sum(z("charged")).over(by_close)).cast(MONEY_SUM))
    return rows.select(
        "country_id", "sale_month", "close_month", "net_revenue",
        (F.col("net_revenue") - F.lag("net_revenue").over(by_close)).cast(MONEY_SUM).alias("restated_by"),
        (F.col("net_revenue") - F.first("net_revenue").over(by_close)).cast(MONEY_SUM).alias("restated_since_first"),
    )


def _rate_to_come(cells: DataFrame, events: DataFrame, base: str, value: str) -> DataFrame:
    """Per country and sale month, the share of ``base`` expected at ages it has not reached.

    ``cells`` are months with the number of months they have been ``open_for``. The share
    at an age is that of all months of the country which have reached it.
    """
    by_age = events.groupBy("country_id", "age").agg(F.sum(value).alias("_value"))
    reached = cells.select(F.col("country_id").alias("_country"), "open_for", base)
    rates = by_age.join(reached, F.col("country_id").eqNullSafe(F.col("_country")) & (F.col("open_for") >= F.col("age")))
    rates = rates.groupBy("country_id", "age").agg(F.first("_value").alias("_value"), F.sum(base).alias("_base"))
    rate = F.col("_value").cast("double") / F.when(F.col("_base") != 0, F.col("_base")).cast("double")
    rates = rates.select(F.col("country_id").alias("_country"), "age", z(rate).alias("rate"))
    to_come = cells.join(rates, F.col("country_id").eqNullSafe(F.col("_country")) & (F.col("age") > F.col("open_for")))
    return to_come.groupBy("country_id", "sale_month").agg(F.sum("rate").alias("rate"))


def chargeback_reserve(accruals: DataFrame, receipts: DataFrame, valuation_month: dt.date | None = None) -> DataFrame:
    """Whether accrued chargebacks cover the claims still to come.

    Per country, earlier sale months show what share of the accrual was claimed
    at each age in months. Ages that a sale month has not reached by
    ``valuation_month`` (by default the latest accrued month) are expected at
    those shares. A negative ``reserve_gap`` means that too little was accrued.
    After the first sums only countries, months and ages are left.
    """
    valued = F.lit(valuation_month or accruals.agg(F.max("sale_month")).first()[0]).cast("date")
    cells = accruals.where(F.col("sale_month") <= valued).groupBy("country_id", "sale_month")
    cells = cells.agg(z(F.sum("chargeback_accrued")).cast(MONEY_SUM).alias("accrued"))
    cells = cells.withColumn("open_for", month_index(valued) - month_index("sale_month"))
    age = F.greatest(F.lit(0), month_index("receipt_month") - month_index("original_sale_month"))
    claims = receipts.where(F.col("receipt_month") <= valued)
    claims = claims.groupBy("country_id", F.col("original_sale_month").alias("sale_month"), age.alias("age"))
    claims = claims.agg(z(F.sum("chargeback_actual")).cast(MONEY_SUM).alias("claimed"))
    claims = _join(claims, cells.select("country_id", "sale_month"), ["country_id", "sale_month"])
    received = claims.groupBy("country_id", "sale_month").agg(F.sum("claimed").cast(MONEY_SUM).alias("received"))

    to_come = _rate_to_come(cells, claims, "accrued", "claimed")
    rows = _join(_join(cells, received, ["country_id", "sale_month"], "left"), to_come, ["country_id", "sale_month"], "left")
    rows = rows.select(
        "country_id", "sale_month", "accrued", z("received").cast(MONEY_SUM).alias("received"),
        (F.col("accrued").cast("double") * F.coalesce("rate", F.lit(0.0))).alias("expected"),
    )
    return rows.withColumn("reserve_gap", (F.col("accrued") - F.col("received")).cast("double") - F.col("expected"))


def expected_final_net_revenue(components: DataFrame, missing: DataFrame, returns: DataFrame, valuation_month: dt.date) -> DataFrame:
    """Where each country's months will end once late deductions and returns are in.

    ``components`` and ``returns`` hold returns up to ``valuation_month`` only, and
    ``missing`` are rows of :func:`missing_deductions` for the same sales. Returns still
    to come are expected at the rates at which earlier months' goods came back at each
    age. Unknown amounts count as 0. After the first sums only countries, months and
    ages are left.
    """
    month, valued = ["country_id", "sale_month"], F.lit(valuation_month).cast("date")
    net = (F.col("gross_revenue") - total_deductions_expr()).cast(MONEY_SUM)
    known = components.where(F.col("sale_month") <= valued).groupBy(month).agg(
        z(F.sum(net)).cast(MONEY_SUM).alias("known_net_revenue")
    )
    lacking = F.col(MISSING[0]) + F.col(MISSING[1]) + F.col(MISSING[2])
    cells = missing.where(F.col("sale_month") <= valued).groupBy(month).agg(
        z(F.sum("gross_revenue")).cast(MONEY_SUM).alias("gross"), F.sum(lacking).cast(MONEY_SUM).alias("missing_deductions")
    ).withColumn("open_for", month_index(valued) - month_index("sale_month"))
    age = F.greatest(F.lit(0), month_index("return_month") - month_index("original_sale_month"))
    returned = returns.groupBy("country_id", F.col("original_sale_month").alias("sale_month"), age.alias("age"))
    returned = _join(returned.agg(z(F.sum("return_value")).cast(MONEY_SUM).alias("returned")), cells.select(month), month)
    rows = _join(_join(cells, known, month), _rate_to_come(cells, returned, "gross", "returned"), month, "left").select(
        *month, "known_net_revenue", "missing_deductions",
        (F.col("gross").cast("double") * F.coalesce("rate", F.lit(0.0))).alias("expected_returns"),
    )
    settled = (F.col("known_net_revenue") - F.col("missing_deductions")).cast("double")
    return rows.withColumn("final_net_revenue", settled - F.col("expected_returns"))


def demand_signal_conflicts(sellthrough: DataFrame) -> DataFrame:
    """Runs of months in which shipments and pharmacy sales moved in opposite directions.

    Movements are summed per brand, country and month first, so a window holds
    at most one row per month. A month is compared with the calendar month
    before it; without that month, or with an unknown or equal sum, it does not
    conflict. ``stock_change`` is what distributors built up over the run.
    """
    monthly = sellthrough.groupBy("brand_id", "country_id", "month").agg(
        F.sum("units_shipped_to_distributor").alias("shipped"), F.sum("units_sold_to_pharmacy").alias("sold")
    ).withColumn("at", month_index("month"))
    by_month = Window.partitionBy("brand_id", "country_id").orderBy("at")
    follows = F.lag("at").over(by_month) == F.col("at") - 1
    moved = monthly.select(
        "*",
        F.when(follows, F.col("shipped") - F.lag("shipped").over(by_month)).alias("d_shipped"),
        F.when(follows, F.col("sold") - F.lag("sold").over(by_month)).alias("d_sold"),
    )
    signal = F.when((F.col("d_shipped") > 0) & (F.col("d_sold") < 0), F.lit("shipments_up_demand_down")).when(
        (F.col("d_shipped") < 0) & (F.col("d_sold") > 0), F.lit("shipments_down_demand_up")
    )
    conflicts = moved.withColumn("signal", signal).where(F.col("signal").isNotNull())
    # Within a run the month and its rank grow together, so their difference names the run.
    rank = F.row_number().over(Window.partitionBy("brand_id", "country_id", "signal").orderBy("at"))
    return conflicts.withColumn("run", F.col("at") - rank).groupBy("brand_id", "country_id", "signal", "run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").alias("months"),
        F.sum("d_shipped").alias("shipped_change"),
        F.sum("d_sold").alias("sold_change"),
        F.sum(F.col("shipped") - F.col("sold")).alias("stock_change"),
    ).drop("run")
