"""Dimensions: decoded brands and countries, the market panel and a calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.operators.sizing import broadcast_if_small


def dim_brands(sales: DataFrame, brand_lookup: DataFrame) -> DataFrame:
    """Every brand id seen in sales, decoded from the brand master.

    Ids compare exactly as stored; a brand missing from the master keeps its
    row with NULL attributes, and master brands without sales are left out.
    """
    seen = sales.select("brand_id").distinct()
    attrs = brand_lookup.select("brand_id", "brand_name", "therapeutic_class", "sub_class", "molecule")
    return seen.join(broadcast_if_small(attrs), "brand_id", "left").select(
        "brand_id", "brand_name", "therapeutic_class", "sub_class", "molecule"
    )


def dim_countries(sales: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Every country id seen in sales, with name, currency and region.

    'de' and 'DE' are different countries and 'Us ' is not 'US': ids are never
    normalised. Unknown countries keep their row with NULL attributes.
    """
    seen = sales.select("country_id").distinct()
    attrs = country_lookup.select("country_id", "country_name", "currency", "region")
    return seen.join(broadcast_if_small(attrs), "country_id", "left").select(
        "country_id", "country_name", "currency", "region"
    )


def dim_market_class(market_units: DataFrame) -> DataFrame:
    """The market panel with its denominator flags and sub-class label.

    Every row is kept as it is. ``included_in_total_class`` is always true,
    ``included_in_branded_class`` follows ``is_branded`` and
    ``molecule_sub_class`` repeats ``sub_class``.
    """
    return market_units.select(
        "molecule",
        "therapeutic_class",
        "sub_class",
        "is_branded",
        "country_id",
        "month",
        "total_units",
        F.lit(True).alias("included_in_total_class"),
        F.col("is_branded").alias("included_in_branded_class"),
        F.col("sub_class").alias("molecule_sub_class"),
    )


def time_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (``date_day``)."""
    days = (end - start).days + 1
    if days < 0:
        raise ValueError("end is before start")
    return spark.range(0, days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
