"""Answer dashboard and metric requests from stored tables.

A build publishes the fact, both reports and metric rollups together
(``publish_marts`` does the first three too). Requests read only these, so they
stay the same until the next build.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.operators import reports
from revgov.operators.metrics import query_metrics
from revgov.operators.publishing import metric_rollups, metrics_from_rollups
from revgov.plans import build, versions
from revgov.sources.tables import RawTables

#: Scenario -> its per-sale detail of the divergence report and of the governed report.
PAGES = {
    "rebate_netting": (reports.detail_rebate_netting, reports.governed_revenue_detail),
    "chargeback_timing": (reports.detail_chargeback_timing, reports.governed_revenue_detail),
    "sellthrough_vs_shipin": (reports.detail_sellthrough, reports.governed_revenue_detail),
    "returns_allocation": (reports.detail_returns_allocation, reports.governed_revenue_detail),
    "market_share_denominator": (reports.detail_market_share, reports.governed_share_detail),
}


ROLLUPS = "metrics/rollups"


class Page(NamedTuple):
    """The four panels of a scenario page, rows in reading order."""

    headline: DataFrame
    detail: DataFrame
    governed: DataFrame
    summary: DataFrame


class Marts:
    """The stored tables of one build: by default the one published last under ``root``."""

    def __init__(self, spark: SparkSession, root: str, version: versions.Version | None = None):
        version = version or versions.current(spark, root)
        if version is None:
            raise FileNotFoundError(f"no build has been published under {root}")
        self.version = version
        read = lambda table: spark.read.parquet(version.path(table))
        self.fact = read("facts/fct_brand_revenue")
        self.governed = read("reports/rpt_governed_revenue")
        self.divergence = read("reports/rpt_metric_divergence")
        self.rollups = read(ROLLUPS) if ROLLUPS in version.tables else None

    @classmethod
    def build(cls, t: RawTables, root: str) -> Marts:
        """Build all tables from raw feeds and publish them together."""
        inputs, folder = build.input_state(t), versions.new_build(root)
        tables = build.store_reports(t, folder)
        # A request reads one level and grain, so each has files of its own.
        groups = ["dimension", "by_country", "grain"]
        rollups = metric_rollups(tables["facts/fct_brand_revenue"])
        rollups.write.partitionBy(*groups).parquet(f"{folder}/{ROLLUPS}")
        return cls(t.spark, root, versions.publish(t.spark, root, folder, [*tables, ROLLUPS], inputs))

    @classmethod
    def up_to_date(cls, t: RawTables, root: str) -> Marts:
        """The published tables, built anew only if a raw table has changed since."""
        version = versions.current(t.spark, root)
        if version is None or ROLLUPS not in version.tables or version.inputs != build.input_state(t):
            return cls.build(t, root)
        return cls(t.spark, root, version)

    def metrics(self, metrics: list[str], group_by: list[str] = (), grain: str | None = "month", where: str | None = None) -> DataFrame:
        """Named metrics from the smallest stored rollup that has them, else from the stored fact."""
        if where is None and self.rollups is not None:
            found = metrics_from_rollups(self.rollups, metrics, group_by, grain)
            if found is not None:
                return found
        return query_metrics(self.fact, metrics, group_by, grain, where)

    def page(self, scenario: str, brands: reports.BrandSelection | None = None) -> Page:
        """A scenario's panels for the named brands, by default all in the fact."""
        if scenario not in PAGES:
            raise ValueError(f"unknown scenario {scenario!r}; known: {list(PAGES)}")
        detail, governed = PAGES[scenario]
        return Page(
            reports.divergence_kpis(self.divergence, brands).where(F.col("scenario") == scenario),
            detail(self.divergence, brands),
            governed(self.governed, brands),
            reports.brand_summary(self.governed, brands),
        )

    def overview(self, brands: reports.BrandSelection | None = None) -> DataFrame:
        """One row per page: its headline figures and the rows of its other panels."""
        # Panels that several pages share are counted once.
        panels = [("summary_rows", list(PAGES), reports.brand_summary(self.governed, brands))]
        for panel in dict.fromkeys(governed for _, governed in PAGES.values()):
            pages = [scenario for scenario, (_, governed) in PAGES.items() if governed is panel]
            panels.append(("governed_rows", pages, panel(self.governed, brands)))
        for scenario, (detail, _) in PAGES.items():
            panels.append(("detail_rows", [scenario], detail(self.divergence, brands)))
        counts = None
        for name, pages, rows in panels:
            part = rows.agg(F.count("*").alias(name)).select(F.explode(F.array(*map(F.lit, pages))).alias("scenario"), name)
            counts = part if counts is None else counts.unionByName(part, allowMissingColumns=True)
        names = ["detail_rows", "governed_rows", "summary_rows"]
        counts = counts.groupBy("scenario").agg(*[F.max(n).alias(n) for n in names])
        return reports.divergence_kpis(self.divergence, brands).join(F.broadcast(counts), "scenario")  # a row per page
