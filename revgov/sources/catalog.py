"""Publishing staged tables as SQL views, and load summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.operators.staging import STAGING
from revgov.sources.tables import RawTables

STAGING_VIEWS = tuple(STAGING)


def publish_views(spark: SparkSession, tables: RawTables) -> DataFrame:
    """Register the seven staging tables as temporary views, stored nowhere.

    Registering again replaces the views. Returns ``view_name, row_count``
    with the number of rows each view returns, counted through SQL.
    """
    for view, (raw_name, stage) in STAGING.items():
        stage(tables.get(raw_name)).createOrReplaceTempView(view)
    counts = [
        spark.sql(f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}")
        for view in STAGING_VIEWS
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named DataFrame, counting every row."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
