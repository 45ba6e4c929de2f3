"""Repeated and conflicting feed rows: claims fit to pay, and sales that count once.

Feeds resend and resubmit rows. Rows that should say the same thing are reduced to
the value they agree on; where they hold several values, the value is left open and
the row is named for a decision. Only counts, sums and extremes are kept per key, so
a key with very many copies costs one row per task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.functions import z
from revgov.operators.skew import DEFAULT_BUCKETS, DEFAULT_HOT_ROWS, SALT, SPREAD, hot_keys, salted
from revgov.schemas import MONEY, MONEY_SUM


def _agreed(column: str) -> Column:
    """The only known value in a group; NULL when there is none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def _conflict(column: str) -> Column:
    """Whether a group holds several known values."""
    return _flag(F.min(column) != F.max(column))


def _flag(flag: Column | str) -> Column:
    """The flag, or false when it is NULL or its row was not matched."""
    return F.coalesce(flag, F.lit(False))


def validate_chargeback_claims(
    claims: DataFrame,
    sales: DataFrame,
    accruals: DataFrame,
    hot_sale_rows: int = DEFAULT_HOT_ROWS,
    salt_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per receipt id: what is payable, what is held back, and why.

    Copies of a claim are paid once. Nothing is paid when they disagree on the sale or
    the amount (``copies_disagree``), state no amount (``no_amount``) or name no known
    sale (``no_sale``). ``payable`` and ``held_back`` add up to all that was claimed.
    ``accrued`` tells whether an amount was set aside for the sale.

    A sale with more than ``hot_sale_rows`` claims is split over ``salt_buckets`` tasks.
    """
    sold = sales.select("sale_id", F.lit(True).alias("sold"), F.lit(False).alias("accrued"))
    reserved = accruals.where("chargeback_accrued is not null")
    reserved = reserved.select("sale_id", F.lit(False).alias("sold"), F.lit(True).alias("accrued"))
    known = sold.unionByName(reserved).groupBy("sale_id").agg(F.max("sold").alias("sold"), F.max("accrued").alias("accrued"))
    rows, keys = claims.select("receipt_id", "sale_id", "chargeback_actual"), ["sale_id"]
    hot = hot_keys([rows], "sale_id", hot_sale_rows)
    if hot is not None:
        rows, known = (salted(df, i, "sale_id", hot, salt_buckets).drop(SPREAD) for i, df in enumerate((rows, known)))
        keys = ["sale_id", SALT]
    receipts = rows.join(known, keys, "left").groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("copies"),
        _agreed("sale_id").alias("sale_id"),
        _agreed("chargeback_actual").alias("claimed"),
        (_conflict("sale_id") | _conflict("chargeback_actual")).alias("_disagree"),
        (F.count("chargeback_actual") == 0).alias("_no_amount"),
        _flag(F.max("sold")).alias("_sold"),
        _flag(F.max("accrued")).alias("accrued"),
        z(F.sum("chargeback_actual")).cast(MONEY_SUM).alias("_total"),
    )
    problems = F.concat_ws(
        ",",
        F.when(F.col("_disagree"), F.lit("copies_disagree")),
        F.when(F.col("_no_amount"), F.lit("no_amount")),
        F.when(~F.col("_sold"), F.lit("no_sale")),
    )
    receipts = receipts.withColumn("problems", problems)
    receipts = receipts.withColumn("payable", F.when(F.col("problems") == "", F.col("claimed")).otherwise(0).cast(MONEY))
    return receipts.select(
        "receipt_id", "copies", "sale_id", "claimed", "problems", "payable",
        (F.col("_total") - F.col("payable")).cast(MONEY_SUM).alias("held_back"), "accrued",
    )


def repair_repeated_sales(
    sales: DataFrame,
    rebates_govt: DataFrame,
    rebates_commercial: DataFrame,
    accruals: DataFrame,
    returns: DataFrame,
    sellthrough: DataFrame,
) -> DataFrame:
    """One row per sale id with the values its repeated rows agree on.

    ``conflicts`` names the columns in which rows of the sale hold several values;
    these are NULL, and so is net revenue when it needs one of them. Returns count
    once per return id. ``published_net_revenue`` is what the governed fact reports
    for the sale over all its rows, and ``removed`` what the repair takes off it.

    The fact pairs all rows of a sale in every feed. Its total follows from their
    counts and sums, so no pairs are made here, however often a sale is repeated.
    """
    identity = ["brand_id", "country_id", "sale_month", "gross_revenue"]
    rows = sales.groupBy("sale_id").agg(
        *[_agreed(c).alias(c) for c in identity],
        *[_conflict(c).alias(f"_conflict_{c}") for c in identity],
        F.sum("gross_revenue").cast(MONEY_SUM).alias("_gross"),
        F.count("gross_revenue").alias("_counted"),
    )
    deductions = {
        "govt_rebate_amount": rebates_govt, "commercial_rebate_amount": rebates_commercial, "chargeback_accrued": accruals,
    }
    for amount, feed in deductions.items():
        rows = rows.join(feed.groupBy("sale_id").agg(
            _agreed(amount).alias(amount),
            _conflict(amount).alias(f"_conflict_{amount}"),
            F.sum(amount).cast(MONEY_SUM).alias(f"_sum_{amount}"),
            F.count(F.lit(1)).alias(f"_rows_{amount}"),
        ), "sale_id", "left")
    each = returns.groupBy("sale_id", "return_id").agg(
        _agreed("return_value").alias("value"),
        _conflict("return_value").alias("conflict"),
        F.sum("return_value").alias("total"),
    )
    booked = "returns_on_booking_month"
    rows = rows.join(each.groupBy("sale_id").agg(
        F.sum("value").cast(MONEY_SUM).alias(booked),
        F.max("conflict").alias(f"_conflict_{booked}"),
        F.sum("total").cast(MONEY_SUM).alias("_returned"),
    ), "sale_id", "left")
    rows = rows.join(sellthrough.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_rows_sellthrough")), "sale_id", "left")

    # Each sale row meets every row of a feed, or one empty row if the feed has none.
    met = {name: F.coalesce(f"_rows_{name}", F.lit(1)) for name in (*deductions, "sellthrough")}

    def pairs(but: str | None = None) -> Column:
        return functools.reduce(lambda a, b: a * b, [count for name, count in met.items() if name != but])

    deducted = z("_returned") * pairs()
    for name in deductions:
        deducted = deducted + z(f"_sum_{name}") * pairs(but=name)
    published = F.when(F.col("_counted") > 0, F.col("_gross") * pairs() - F.col("_counted") * deducted)

    columns = [*deductions, booked]
    types = dict.fromkeys(deductions, MONEY) | {booked: MONEY_SUM}
    settled = {c: F.when(~_flag(f"_conflict_{c}"), z(c)).cast(types[c]) for c in columns}
    names = [F.when(_flag(f"_conflict_{c}"), F.lit(c)) for c in (*identity, *columns)]
    rows = rows.select(
        "sale_id", *identity, *[column.alias(c) for c, column in settled.items()],
        F.concat_ws(",", *names).alias("conflicts"), published.cast(MONEY_SUM).alias("published_net_revenue"),
    )
    net = F.col("gross_revenue")
    for c in columns:
        net = net - F.col(c)
    rows = rows.withColumn("net_revenue", net.cast(MONEY_SUM))
    return rows.select(
        "sale_id", *identity, *columns, "net_revenue", "conflicts", "published_net_revenue",
        (F.col("published_net_revenue") - F.col("net_revenue")).cast(MONEY_SUM).alias("removed"),
    )
