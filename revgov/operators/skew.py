"""Splitting hot join keys across tasks.

When one key holds a large share of a feed's rows (for example a sale id
repeated by resent files, or one with millions of rebate rows), every join on
that key lands in one task. Such keys are found with one partial aggregate, and
only they are salted: the rows of the feed that has most of them are spread
round-robin over ``buckets`` salt values from 1, and those of all other feeds are
copied once per salt value. Other keys keep salt 0, so their rows are not copied.
Each spread row still meets every matching row exactly once. Copying costs less than
the join itself, whose result has every copied row beside every spread one.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.operators.sizing import broadcast_if_small

SALT = "_salt"
#: For rows of a hot key, the position of the feed that is spread.
SPREAD = "_spread"
# A key with more rows than this in one feed is split (about one task's worth).
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_BUCKETS = 64


def hot_keys(feeds: list[DataFrame], key: str, threshold: int) -> DataFrame | None:
    """Keys with more than ``threshold`` rows in a feed, and the feed with most as ``SPREAD``.

    There can be at most (row count / threshold) of them, and they are broadcast
    when provably few. Returns None when no feed has more than ``threshold`` rows,
    so that no key can be hot. Their count and all joins share one kept result.
    """
    sizes = _stacked([feed.select(F.lit(i).alias(SPREAD)) for i, feed in enumerate(feeds)])
    large = [r[SPREAD] for r in sizes.groupBy(SPREAD).count().where(F.col("count") > threshold).collect()]
    if not large:
        return None
    counted = _stacked([
        feeds[i].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > threshold).withColumn(SPREAD, F.lit(i))
        for i in sorted(large)
    ])
    fullest = F.max_by(SPREAD, F.struct("_rows", -F.col(SPREAD))).alias(SPREAD)
    return broadcast_if_small(counted.groupBy(key).agg(fullest).persist())


def salted(rows: DataFrame, feed: int, key: str, hot: DataFrame, buckets: int) -> DataFrame:
    """The rows of the feed at position ``feed`` with ``SALT`` and ``SPREAD``.

    Rows without a key match nothing, so they are spread too.
    """
    placed = rows.withColumn("_own", F.pmod(F.monotonically_increasing_id(), F.lit(buckets)).cast("int") + 1)
    spread = F.col(key).isNull() | (F.col(SPREAD) == feed)
    salts = (
        F.when(spread, F.array("_own"))
        .when(F.col(SPREAD).isNotNull(), F.sequence(F.lit(1), F.lit(buckets)))
        .otherwise(F.array(F.lit(0)))
    )
    return placed.join(hot, key, "left").select(*rows.columns, SPREAD, F.explode(salts).alias(SALT))


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)
