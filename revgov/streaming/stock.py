"""Distributor stock at every month end, kept up to date as movements arrive.

The stored balances are partitioned by month. A batch of movements changes its own
months and all later ones, so only those are rolled forward again, from the balances
before them. A batch replayed after a failure finds its result staged and stores that,
so no movement counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revgov.operators.accounting import balances_after
from revgov.sources.partitioned import PartitionedTable
from revgov.streaming.totals import run_batches, run_name, stream_source

BALANCES_SCHEMA = T.StructType(
    [T.StructField("brand_id", T.StringType()), T.StructField("country_id", T.StringType()), T.StructField("month", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in ("shipped", "sold", "opening_units", "available_units", "closing_units")]
)


def stream_stock_balances(
    spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Roll distributor stock forward with every new file of movements; return the balances.

    They equal :func:`revgov.operators.accounting.inventory_rollforward` over all files.
    """
    table = PartitionedTable(spark, output_path, BALANCES_SCHEMA, "month")
    run_id = run_name(checkpoint_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                table.replace(f"{run_id}:{batch_id}", lambda: balances_after(table.read(), batch))
        finally:
            batch.unpersist()

    movements = stream_source(spark, source_dir, "raw_distributor_sellthrough", max_files_per_trigger)
    run_batches(movements, apply, checkpoint_path, "stock_balances")
    return table.read().select(BALANCES_SCHEMA.fieldNames())
