"""Joins that attach components, attributes, denominators and ledger figures.

All are equi-joins with ordinary NULL semantics (a NULL key matches nothing).
The per-sale joins all key on ``sale_id``, so Spark shuffles each input once
and every join in the chain reuses that partitioning. Lookups that are small
are broadcast after a size check; everything else is left to AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgov.functions import z
from revgov.operators.aggregates import returns_by_booking_month
from revgov.operators.sizing import broadcast_if_small
from revgov.operators.skew import DEFAULT_BUCKETS, DEFAULT_HOT_ROWS, SALT, SPREAD, hot_keys, salted
from revgov.schemas import MONEY, MONEY_SUM

#: Marks rows whose sale id other rows have too.
REPEATS = "sale_repeats"

#: Fact column -> its name beside the rival figures.
GOVERNED_VALUES = {
    "net_revenue": "governed_net_revenue",
    "units_sold": "governed_units_sold",
    "market_share_pct_sub_class": "governed_market_share_pct",
}

SALE_COMPONENT_COLUMNS = [
    "sale_id",
    "brand_id",
    "country_id",
    "sale_month",
    "gross_revenue",
    "paid_units_shipped",
    "free_sample_units_shipped",
    "govt_rebate",
    "commercial_rebate",
    "chargeback_accrual",
    "returns_on_booking_month",
    "return_units",
    "sellthrough_units",
]


def sale_components(
    sales: DataFrame,
    rebates_govt: DataFrame,
    rebates_commercial: DataFrame,
    accruals: DataFrame,
    returns: DataFrame,
    sellthrough: DataFrame,
    hot_sale_rows: int | None = DEFAULT_HOT_ROWS,
    salt_buckets: int = DEFAULT_BUCKETS,
    mark_repeats: bool = False,
) -> DataFrame:
    """Each sale with its deductions and sell-through, one row per match.

    Rebates, accruals and sell-through are joined without aggregating, so a
    sale with two rebate rows yields two rows: duplicates surface in the
    uniqueness check instead of being silently dropped. Returns are summed per
    sale first. Missing deductions become 0; missing sell-through falls back
    to the paid units. Keeps ``net_price_per_unit`` for the fact.

    A sale id with more than ``hot_sale_rows`` rows in the sales or in any feed
    joined to them is split over ``salt_buckets`` tasks in every join of the chain
    (see :mod:`revgov.operators.skew`); ``None`` turns the split off.

    ``mark_repeats`` adds the boolean ``sale_repeats`` and the number of the part
    that a split sale's row is in. Rows of one sale are together after the joins,
    so counting them takes no further shuffle.
    """
    children = [
        rebates_govt.select("sale_id", "govt_rebate_amount"),
        rebates_commercial.select("sale_id", "commercial_rebate_amount"),
        accruals.select("sale_id", "chargeback_accrued"),
        sellthrough.select("sale_id", "units_sold_to_pharmacy"),
        returns_by_booking_month(returns),
    ]
    feeds = [sales, *children]
    # Returns have one row per sale, so no sale id is hot in them.
    hot = None if hot_sale_rows is None else hot_keys(feeds[:-1], "sale_id", hot_sale_rows)
    if hot is None:
        joined, keys = sales, ["sale_id"]
        for child in children:
            joined = joined.join(child, keys, "left")
    else:
        joined, keys = salted(sales, 0, "sale_id", hot, salt_buckets), ["sale_id", SALT]
        for position, child in enumerate(children, start=1):
            part = salted(child, position, "sale_id", hot, salt_buckets).drop(SPREAD)
            joined = joined.join(part.withColumn("_met", F.col("sale_id")), keys, "left")
            # A copied sale may find none of the spread rows in its part; other parts have them.
            joined = joined.where(~F.col(SPREAD).eqNullSafe(position) | F.col("_met").isNotNull()).drop("_met")
    marks = []
    if mark_repeats:
        together = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
        part = F.lit(0) if hot is None else F.col(SALT)
        marks = [(F.col("sale_id").isNotNull() & (together | (part > 0))).alias(REPEATS), part.alias(SALT)]
    return joined.select(
        "sale_id",
        "brand_id",
        "country_id",
        "sale_month",
        "gross_revenue",
        "paid_units_shipped",
        "free_sample_units_shipped",
        z("govt_rebate_amount").cast(MONEY).alias("govt_rebate"),
        z("commercial_rebate_amount").cast(MONEY).alias("commercial_rebate"),
        z("chargeback_accrued").cast(MONEY).alias("chargeback_accrual"),
        z("total_return_value").cast(MONEY_SUM).alias("returns_on_booking_month"),
        z("total_return_units").cast("bigint").alias("return_units"),
        F.coalesce("units_sold_to_pharmacy", "paid_units_shipped").alias("sellthrough_units"),
        "net_price_per_unit",
        *marks,
    )


def join_sale_components(
    sales: DataFrame,
    rebates_govt: DataFrame,
    rebates_commercial: DataFrame,
    accruals: DataFrame,
    returns: DataFrame,
    sellthrough: DataFrame,
) -> DataFrame:
    """The per-sale components in their published layout."""
    return sale_components(sales, rebates_govt, rebates_commercial, accruals, returns, sellthrough).select(
        SALE_COMPONENT_COLUMNS
    )


def join_dimensions(sales: DataFrame, brand_lookup: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Sales with brand and country attributes; unknown ids keep their sale."""
    brands = broadcast_if_small(brand_lookup.select("brand_id", "brand_name", "therapeutic_class", "sub_class"))
    countries = broadcast_if_small(country_lookup.select("country_id", "country_name", "region"))
    return (
        sales.select("sale_id", "brand_id", "country_id", "sale_month")
        .join(brands, "brand_id", "left")
        .join(countries, "country_id", "left")
        .select(
            "sale_id", "brand_id", "country_id", "sale_month", "brand_name",
            "therapeutic_class", "sub_class", "country_name", "region",
        )
    )


def attach_brand_attributes(rows: DataFrame, brand_lookup: DataFrame) -> DataFrame:
    """Add ``brand_name``, ``therapeutic_class`` and ``sub_class`` by ``brand_id``."""
    brands = broadcast_if_small(brand_lookup.select("brand_id", "brand_name", "therapeutic_class", "sub_class"))
    return rows.join(brands, "brand_id", "left")


def attach_cell_totals(rows: DataFrame, totals: DataFrame, month_column: str, value_columns: dict[str, str]) -> DataFrame:
    """Add cell-level totals matched on brand, country and ``sale_month``.

    ``totals`` is keyed by ``brand_id``, ``country_id`` and ``month_column``.
    ``value_columns`` maps each total to its output name; unmatched or NULL
    totals become 0. Every row of a cell receives the cell's whole total.
    """
    keyed = totals.select(
        F.col("brand_id").alias("_cell_brand"),
        F.col("country_id").alias("_cell_country"),
        F.col(month_column).alias("_cell_month"),
        *[F.col(src).alias(f"_cell_{dst}") for src, dst in value_columns.items()],
    )
    joined = rows.join(
        keyed,
        (rows["brand_id"] == keyed["_cell_brand"])
        & (rows["country_id"] == keyed["_cell_country"])
        & (rows["sale_month"] == keyed["_cell_month"]),
        "left",
    )
    return joined.select(
        *rows.columns,
        *[z(f"_cell_{dst}").cast(MONEY_SUM).alias(dst) for dst in value_columns.values()],
    )


def event_period_totals(chargebacks_by_month: DataFrame, returns_by_month: DataFrame) -> DataFrame:
    """Claims received and returns come back per cell, in one table.

    Both per-cell aggregates are stacked and grouped once more by brand, country
    and month, so sales need a single cell-level join, which AQE can split when
    one cell is very large. As each cell has one row, Spark leaves out the join,
    and with it the claims, for requests that use neither total.
    """
    claims = chargebacks_by_month.withColumnRenamed("cash_month", "month")
    returned = returns_by_month.withColumnRenamed("return_month", "month")
    both = claims.unionByName(returned, allowMissingColumns=True)
    return both.groupBy("brand_id", "country_id", "month").agg(
        F.max("chargeback_cash_this_month").alias("chargeback_cash_this_month"),
        F.max("return_value_received_this_month").alias("return_value_received_this_month"),
    )


EVENT_PERIOD_COLUMNS = {
    "chargeback_cash_this_month": "chargeback_cash",
    "return_value_received_this_month": "returns_on_return_month",
}


def join_event_period(sales: DataFrame, chargebacks_by_month: DataFrame, returns_by_month: DataFrame) -> DataFrame:
    """Each sale with the claims received and returns that came back in its cell.

    A receipt or return that lands in a month without a sale row reaches no
    output row; the aggregates themselves still show it.
    """
    rows = sales.select("sale_id", "brand_id", "country_id", "sale_month")
    totals = event_period_totals(chargebacks_by_month, returns_by_month)
    return attach_cell_totals(rows, totals, "month", EVENT_PERIOD_COLUMNS)


def attach_market_denominators(
    rows: DataFrame,
    sub_class_totals: DataFrame | None = None,
    class_totals: DataFrame | None = None,
) -> DataFrame:
    """Add market denominators by class, sub-class, country and ``sale_month``.

    ``rows`` carry ``therapeutic_class``, ``sub_class``, ``country_id`` and
    ``sale_month``. Sub-class totals add ``sub_class_units`` and
    ``branded_sub_class_units``; class totals add ``total_class_units`` and
    ``branded_class_units``. Each is 0 when unmatched or NULL. The totals are
    bounded by classes x sub-classes x countries x months, so they are
    broadcast after a size check rather than shuffling the sales.
    """
    out = rows
    if sub_class_totals is not None:
        sub = broadcast_if_small(
            sub_class_totals.select(
                F.col("therapeutic_class").alias("_sub_class_class"),
                F.col("molecule_sub_class").alias("_sub_class_name"),
                F.col("country_id").alias("_sub_class_country"),
                F.col("month").alias("_sub_class_month"),
                F.col("sub_class_total_units").alias("_sub_units"),
                F.col("branded_only_total_units").alias("_sub_branded"),
            )
        )
        out = out.join(
            sub,
            (out["therapeutic_class"] == sub["_sub_class_class"])
            & (out["sub_class"] == sub["_sub_class_name"])
            & (out["country_id"] == sub["_sub_class_country"])
            & (out["sale_month"] == sub["_sub_class_month"]),
            "left",
        ).select(
            *out.columns,
            z("_sub_units").cast("bigint").alias("sub_class_units"),
            z("_sub_branded").cast("bigint").alias("branded_sub_class_units"),
        )
    if class_totals is not None:
        cls = broadcast_if_small(
            class_totals.select(
                F.col("therapeutic_class").alias("_class_class"),
                F.col("country_id").alias("_class_country"),
                F.col("month").alias("_class_month"),
                F.col("total_class_units").alias("_class_units"),
                F.col("branded_only_units").alias("_class_branded"),
            )
        )
        out = out.join(
            cls,
            (out["therapeutic_class"] == cls["_class_class"])
            & (out["country_id"] == cls["_class_country"])
            & (out["sale_month"] == cls["_class_month"]),
            "left",
        ).select(
            *out.columns,
            z("_class_units").cast("bigint").alias("total_class_units"),
            z("_class_branded").cast("bigint").alias("branded_class_units"),
        )
    return out


def join_market_denominators(
    sales: DataFrame, brand_lookup: DataFrame, sub_class_totals: DataFrame, class_totals: DataFrame
) -> DataFrame:
    """Each sale with its sub-class and whole-class market denominators."""
    brands = broadcast_if_small(brand_lookup.select("brand_id", "therapeutic_class", "sub_class"))
    rows = sales.select("sale_id", "brand_id", "country_id", "sale_month").join(brands, "brand_id", "left")
    rows = rows.select("sale_id", "brand_id", "country_id", "sale_month", "therapeutic_class", "sub_class")
    return attach_market_denominators(rows, sub_class_totals, class_totals)


def join_governed_values(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Pair each row with every fact row of its ``sale_id``.

    Adds ``governed_net_revenue``, ``governed_units_sold`` and
    ``governed_market_share_pct``. A sale that repeats k times in both inputs
    yields k x k pairs, as a plain equi-join does; AQE splits a hot sale id.
    """
    governed = fact.select(F.col("sale_id").alias("_gov_sale_id"), *[F.col(c).alias(name) for c, name in GOVERNED_VALUES.items()])
    return rows.join(governed, rows["sale_id"] == governed["_gov_sale_id"], "inner").drop("_gov_sale_id")


def join_ledger(ledger_grain: DataFrame, ledger: DataFrame) -> DataFrame:
    """Governed net revenue beside the ledger's, per brand, country and month.

    Cells on only one side are left out. ``variance_pct`` is
    ``abs(governed - ledger) / ledger`` as an unrounded fraction (0.02 is 2%),
    NULL when the ledger figure is 0 or NULL, and negative when it is negative.
    """
    gl = ledger.select(
        F.col("brand_id").alias("_gl_brand"),
        F.col("country_id").alias("_gl_country"),
        F.col("gl_month").alias("_gl_month"),
        "gl_net_revenue",
    )
    joined = ledger_grain.join(
        gl,
        (ledger_grain["brand_id"] == gl["_gl_brand"])
        & (ledger_grain["country_id"] == gl["_gl_country"])
        & (ledger_grain["sale_month"] == gl["_gl_month"]),
        "inner",
    )
    governed, booked = F.col("governed_net_revenue"), F.col("gl_net_revenue")
    variance = F.abs(governed - booked).cast("double") / F.when(booked != 0, booked).cast("double")
    return joined.select(
        "brand_id", "country_id", "sale_month", "governed_net_revenue", "gl_net_revenue",
        variance.alias("variance_pct"),
    )
