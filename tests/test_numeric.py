"""Exact percentage rounding against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revgov.functions import div_round, pct


def expected_pct(n: Decimal, d: Decimal, places: int):
    """100 n / d rounded half away from zero, in a context wide enough to be exact."""
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        exact = (Decimal(100) * n) / d
        return exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


money = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40), st.sampled_from([0, 1, 2]))
def test_pct_matches_exact_decimal_rounding(spark, pairs, places):
    rows = [(str(n), str(d)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n string, d string").select(
        F.col("n").cast("decimal(18,2)").alias("n"), F.col("d").cast("decimal(18,2)").alias("d")
    )
    got = [r[0] for r in df.select(pct("n", "d", places)).collect()]
    assert got == [expected_pct(n, d, places) for n, d in pairs]


def test_half_way_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, -8), (5, 1000), (0, 3), (7, 0), (None, 3), (3, None)], "n long, d long")
    got = [r[0] for r in df.select(div_round("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("0.00"), None, None, None]


def test_units_percentages_near_boundaries(spark):
    # 1/3 = 33.333..., 2/3 = 66.666..., 1/8 = 12.5, 1/200 = 0.5 (points)
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (1, 200), (1, 2000)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d", 1)).collect()]
    assert got == [Decimal("33.3"), Decimal("66.7"), Decimal("12.5"), Decimal("0.5"), Decimal("0.1")]
