"""Cash-basis chargeback and return-month totals as streaming aggregations.

Claims and returns land out of order, sometimes months after the month they
belong to. No watermark is set, so a late row still updates its month's
total; the running sums live in Spark's state store under the checkpoint
folder. Each micro-batch emits only the groups whose totals changed (update
mode) and merges them into a table partitioned by month, rewriting just the
months touched. A batch replayed after a failure carries the same absolute
totals and rewrites the same partitions: restarting from the checkpoint
neither loses nor double-counts a row.

Deployments with many cells should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state stays off-heap.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revgov.operators.sizing import broadcast_if_small
from revgov.schemas import MONEY_SUM, RAW_SCHEMAS
from revgov.sources.partitioned import PartitionedTable
from revgov.sources.tables import scan_raw_table, table_path


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` of an input folder as a stream of new files.

    The declared schema is enforced: a missing column fails before the stream
    starts. A table stored as one file is watched through its folder with a
    file-name filter; a table stored as a folder is watched directly.
    """
    path = table_path(source_dir, name)
    scan_raw_table(spark, path, name)  # fails fast on a missing column
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def running_totals(events: DataFrame, keys: list, value: str, total_name: str) -> DataFrame:
    """Sum of ``value`` per key; NULL terms skipped, NULL when all are NULL."""
    return events.groupBy(*keys).agg(F.sum(value).cast(MONEY_SUM).alias(total_name))


def _merge_changed_groups(table: PartitionedTable, keys: list[str], run_id: str):
    """foreachBatch sink: merge each batch's changed groups into ``table``.

    Update mode hands each batch only the groups whose totals changed, with
    their new absolute totals from the state store. Their month partitions
    are rebuilt from the stored rows of other groups plus the changed rows,
    so replaying a batch after a failure writes the same partitions again.
    """
    month = table.partition_column

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            def content() -> DataFrame:
                stored = table.read()
                months = broadcast_if_small(batch.select(F.col(month).alias("_m")).distinct())
                in_months = stored.join(months, stored[month].eqNullSafe(months["_m"]), "left_semi")
                changed = batch.select([F.col(k).alias(f"_k_{k}") for k in keys])
                same_group = None
                for k in keys:
                    cond = in_months[k].eqNullSafe(changed[f"_k_{k}"])
                    same_group = cond if same_group is None else same_group & cond
                kept = in_months.join(changed, same_group, "left_anti")
                return kept.unionByName(batch.select(*in_months.columns))

            if not batch.isEmpty():
                table.replace(f"{run_id}:{batch_id}", content)
        finally:
            batch.unpersist()

    return merge


def run_name(checkpoint_path: str) -> str:
    """Tells the batches of streams with different checkpoints apart."""
    return hashlib.sha1(checkpoint_path.encode()).hexdigest()[:16]


def run_batches(rows: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_path: str, query_name: str) -> None:
    """Process everything available now, then stop; resumable from the checkpoint."""
    query = (
        rows.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("update")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query_name} failed: {query.exception()}")


def run_totals(totals: DataFrame, table: PartitionedTable, keys: list[str], checkpoint_path: str, query_name: str) -> None:
    """Merge the totals that new rows change into ``table``."""
    run_batches(totals, _merge_changed_groups(table, keys, run_name(checkpoint_path)), checkpoint_path, query_name)


CHARGEBACK_TOTALS_SCHEMA = T.StructType([
    T.StructField("brand_id", T.StringType()),
    T.StructField("country_id", T.StringType()),
    T.StructField("cash_month", T.DateType()),
    T.StructField("chargeback_cash_this_month", MONEY_SUM),
])
RETURN_TOTALS_SCHEMA = T.StructType([
    T.StructField("brand_id", T.StringType()),
    T.StructField("country_id", T.StringType()),
    T.StructField("return_month", T.DateType()),
    T.StructField("return_value_received_this_month", MONEY_SUM),
])


def stream_chargebacks_by_receipt_month(
    spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep claims per brand, country and receipt month up to date; return the table.

    The table is partitioned by ``cash_month``; each batch rewrites only the
    months whose totals changed.
    """
    claims = stream_source(spark, source_dir, "raw_chargebacks_actual", max_files_per_trigger)
    keys = ["brand_id", "country_id", "cash_month"]
    totals = running_totals(
        claims,
        ["brand_id", "country_id", F.col("receipt_month").alias("cash_month")],
        "chargeback_actual",
        "chargeback_cash_this_month",
    )
    table = PartitionedTable(spark, output_path, CHARGEBACK_TOTALS_SCHEMA, "cash_month")
    run_totals(totals, table, keys, checkpoint_path, "chargebacks_by_receipt_month")
    return table.read().select([f.name for f in CHARGEBACK_TOTALS_SCHEMA])


def stream_returns_by_return_month(
    spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep return value per brand, country and return month up to date; return the table.

    The table is partitioned by ``return_month``; each batch rewrites only the
    months whose totals changed.
    """
    returns = stream_source(spark, source_dir, "raw_returns", max_files_per_trigger)
    keys = ["brand_id", "country_id", "return_month"]
    totals = running_totals(returns, keys, "return_value", "return_value_received_this_month")
    table = PartitionedTable(spark, output_path, RETURN_TOTALS_SCHEMA, "return_month")
    run_totals(totals, table, keys, checkpoint_path, "returns_by_return_month")
    return table.read().select([f.name for f in RETURN_TOTALS_SCHEMA])
