"""Named governed metrics that can be sliced by declared dimensions.

A metric is declared once, as a sum of a fact measure or a ratio of two such
sums, and :func:`query_metrics` turns a request (metrics, dimensions, time
grain, filter) into one ``groupBy().agg()`` over the fact. Ratios are ratios
of sums, never means of row ratios.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgov.functions import period_start
from revgov.schemas import MONEY_SUM

# Measure name -> fact column it sums.
MEASURES = {
    "gross_revenue_amount": "gross_revenue",
    "net_revenue_amount": "net_revenue",
    "total_deductions_amount": "total_deductions",
    "units_sold_count": "units_sold",
    "free_sample_units_count": "free_sample_units",
    "return_units_count": "return_units",
    "sub_class_market_units": "sub_class_total_units",
}

# Dimensions a request may group by; ``sale_id`` is the sale entity.
DIMENSIONS = ("sale_id", "brand_id", "brand_name", "country_id", "therapeutic_class", "sub_class")

TIME_DIMENSION = "sale_month"


@dataclass(frozen=True)
class Metric:
    """A sum of one measure, or ``factor * sum(numerator) / sum(denominator)``."""

    name: str
    description: str
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None
    factor: int = 1

    def expression(self, columns: dict[str, str] = MEASURES) -> Column:
        """The metric over rows that have the measures in ``columns``."""
        if self.measure is not None:
            total = F.sum(columns[self.measure])
            if MEASURES[self.measure] in ("gross_revenue", "net_revenue", "total_deductions"):
                total = total.cast(MONEY_SUM)
            return total.alias(self.name)
        num = F.sum(columns[self.numerator])
        den = F.sum(columns[self.denominator])
        if self.factor != 1:
            num = num * F.lit(self.factor)
        ratio = num.cast("double") / F.when(den != 0, den).cast("double")
        return ratio.alias(self.name)


METRICS = {
    m.name: m
    for m in (
        Metric("revenue_gross", "Gross revenue before any deduction", measure="gross_revenue_amount"),
        Metric("net_revenue", "Governed net revenue", measure="net_revenue_amount"),
        Metric("total_deductions", "All gross-to-net deductions", measure="total_deductions_amount"),
        Metric("units_sold", "Paid units, not reduced by returns", measure="units_sold_count"),
        Metric(
            "market_denominator_units",
            "Sub-class market units; not additive across brands of one sub-class",
            measure="sub_class_market_units",
        ),
        Metric("return_units", "Returned units, on the booking month", measure="return_units_count"),
        Metric("free_sample_units", "Free sample units shipped", measure="free_sample_units_count"),
        Metric(
            "market_share_pct",
            "100 x units sold / sub-class market units",
            numerator="units_sold_count",
            denominator="sub_class_market_units",
            factor=100,
        ),
        Metric(
            "net_revenue_per_unit",
            "Net revenue / units sold",
            numerator="net_revenue_amount",
            denominator="units_sold_count",
        ),
    )
}


def check_request(metrics: list[str] | tuple[str, ...], group_by: list[str] | tuple[str, ...]) -> None:
    """Raise a ValueError for metrics or dimensions that don't exist."""
    unknown = [m for m in metrics if m not in METRICS]
    if unknown or not metrics:
        raise ValueError(f"unknown metrics {unknown}; known: {sorted(METRICS)}")
    bad_dims = [d for d in group_by if d not in DIMENSIONS]
    if bad_dims:
        raise ValueError(f"unknown dimensions {bad_dims}; known: {DIMENSIONS}")


def query_metrics(
    fact: DataFrame,
    metrics: list[str] | tuple[str, ...],
    group_by: list[str] | tuple[str, ...] = (),
    grain: str | None = "month",
    where: Column | str | None = None,
) -> DataFrame:
    """Aggregate named metrics over the fact.

    ``group_by`` names dimensions from :data:`DIMENSIONS`; ``grain`` adds
    ``metric_time``, the first day of the sale month's month, quarter or year
    (None for no time dimension); ``where`` filters fact rows first, as a
    Column or SQL text. NULL dimension values form their own group. Output
columns: the dimensions, ``metric_time``, then the metrics in order.
    """
    check_request(metrics, group_by)
    rows = fact
    if where is not None:
        rows = rows.where(F.expr(where) if isinstance(where, str) else where)
    keys: list[Column] = [F.col(d) for d in group_by]
    if grain is not None:
        keys.append(period_start(TIME_DIMENSION, grain).alias("metric_time"))
    return rows.groupBy(*keys).agg(*[METRICS[m].expression() for m in metrics])
