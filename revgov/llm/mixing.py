"""Mix sources so that each gets its share of the words.

Which documents are taken follows from a hash of each document. Per source, a
histogram of words by hash range shows in which range the budget ends; only that
range is divided again, until it holds one document. Documents are then taken by
comparing their hash with the source's threshold, without sorting any rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgov.llm.storage import stored

#: Hash bits, and bits that one histogram tells apart.
BITS, STEP = 60, 12


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row.

    ``size`` is the number of words, 0 for a null text. Sources in order of code
    point, null last, have the ``weights`` in turn. All sources together are to
    give as many words as the corpus has, each in proportion to its weight but
    at most ``most`` times its own size; what that leaves over goes to the
    others by weight. Every document is taken ``copies`` times, so ``taken`` is
    ``copies * size``, and no more than ``most`` times. Sources without words
    are not taken. The choice depends on the rows' content alone: repeated rows
    are taken alike. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS)
    sizes = stored(docs.select("doc_id", "source", words.alias("size"), place.alias("place")), "sizes")
    budgets = stored(_budgets(source_targets(sizes, weights, most), most), "budgets")
    limits = _close_gaps(sizes, _ranges(sizes, budgets))
    extra = (_in_ranges() | F.array_contains("extras", F.col("place"))) & (F.col("whole") < most) & (F.col("size") > 0)
    rows = _with_source(sizes, limits).withColumn("copies", (F.col("whole") + extra.cast("int")).cast("int"))
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """``source, source_size, target``, one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Those that reach their cap first come first. A source's level is the words
    # per weight left for it and all that come after.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    sources = sources.withColumn("level", level)
    below = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))
    share = F.col("weight") * F.max(below).over(every)
    return sources.select("source", "source_size", F.least(F.col("cap").cast("double"), share).alias("target"))


def _budgets(targets: DataFrame, most: int) -> DataFrame:
    """Whole copies of each source, and the words still to take once more."""
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most)))
    targets = targets.withColumn("whole", F.coalesce(whole, F.lit(0)))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    return targets.withColumn("rest", F.when(F.col("whole") < most, F.greatest(rest, F.lit(0.0))).otherwise(0.0))


def _ranges(sizes: DataFrame, budgets: DataFrame, rounds: int = 4) -> DataFrame:
    """Add ``ranges``: which documents to take once more, and lower ``rest`` by them.

    A range ends at the first document that is too large for what is left. If
    much is left, another range behind it takes those that are small enough.
    """
    limits = budgets.withColumns({"ranges": F.array().cast(f"array<struct<{_RANGE}>>"), "low": F.lit(0).cast("long"), "top": F.lit(1 << 62)})
    for _ in range(rounds):
        limits = _threshold(sizes, limits)
        new = F.array(F.struct("low", F.col("threshold").alias("high"), "top"))
        limits = limits.withColumn("ranges", F.concat("ranges", new)).withColumns({"low": F.col("threshold"), "top": F.floor("rest")})
        limits = stored(limits.drop("threshold"), "limits")
        if limits.where((F.col("low") < 1 << BITS) & (F.col("rest") > 0.002 * F.col("source_size"))).isEmpty():
            break
    return limits


_RANGE = "low:long,high:long,top:long"


def _in_ranges() -> Column:
    return F.exists("ranges", lambda r: (F.col("place") >= r.low) & (F.col("place") < r.high) & (F.col("size") <= r.top))


def _threshold(sizes: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``threshold``: what lies from ``low`` up to it fits ``rest``, which keeps what is left."""
    limits = limits.withColumn("threshold", F.lit(0).cast("long"))
    kept = [name for name in limits.columns if name not in ("rest", "threshold")]
    for shift in range(BITS - STEP, -1, -STEP):
        # The open range of each source is one bucket of the histogram before.
        inside = F.shiftright("place", shift + STEP) == F.shiftright("threshold", shift + STEP)
        free = (F.col("place") >= F.col("low")) & (F.col("size") <= F.col("top"))
        bucket = F.shiftleft(F.shiftright("place", shift), shift)
        histogram = _with_source(sizes, limits).where(inside & free).groupBy("source", "rest", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("docs")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        bounds = histogram.withColumn("upto", upto).groupBy(F.col("source").alias("s")).agg(
            F.min(F.when(F.col("upto") > F.col("rest"), F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"), "docs"))).alias("end"),
            F.sum("words").alias("all"),
        )
        # Without an end everything fits.
        end, joined = F.col("end"), limits.join(bounds, F.col("source").eqNullSafe(F.col("s")), "left")
        full = F.lit(1 << BITS) if shift == BITS - STEP else F.col("threshold")
        limits = stored(joined.select(
            *kept, (F.col("rest") - F.coalesce(end.before, "all", F.lit(0))).alias("rest"),
            F.coalesce(end.bucket, full).alias("threshold"), F.coalesce(end.docs, F.lit(0)).alias("docs"),
        ), "limits")
        if limits.where("docs > 1").isEmpty():
            break
        limits = limits.drop("docs")
    return limits.drop("docs")


def _close_gaps(sizes: DataFrame, limits: DataFrame, steps: int = 4) -> DataFrame:
    """Add ``extras``: single documents outside the ranges that fill what is left.

    Each step takes the largest that fits, or else one that is too large by less
    than what is left. It ends when no source finds one.
    """
    limits = limits.withColumn("extras", F.array().cast("array<long>"))
    for _ in range(steps):
        over = F.col("size") - F.col("rest")
        free = ~_in_ranges() & ~F.array_contains("extras", F.col("place"))
        best = _with_source(sizes, limits).where(free & (F.col("size") > 0) & (F.abs(over) < F.col("rest"))).groupBy(
            F.col("source").alias("s")
        ).agg(F.min_by(F.struct("place", "size"), F.struct(over > 0, F.abs(over), "place")).alias("best"))
        best = stored(best, "best")
        if best.isEmpty():
            break
        joined = limits.join(best, F.col("source").eqNullSafe(F.col("s")), "left")
        found = F.when(F.col("best").isNotNull(), F.array("best.place")).otherwise(F.array().cast("array<long>"))
        limits = stored(joined.select(
            "source", "source_size", "target", "whole", (F.col("rest") - F.coalesce("best.size", F.lit(0))).alias("rest"),
            "ranges", F.concat("extras", found).alias("extras"),
        ), "limits")
    return limits


def _with_source(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add each row's source figures; null is a source like any other."""
    limits = limits.withColumnRenamed("source", "s")
    return rows.join(limits, F.col("source").eqNullSafe(F.col("s"))).drop("s")
