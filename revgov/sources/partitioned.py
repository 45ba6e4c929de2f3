"""A Parquet table whose month partitions are replaced whole, restartably.

Used by the incremental refreshes and the streaming totals. An update
(1) computes the new content of the affected partitions into a staging slot
inside the table folder (``_staging``, hidden from readers), (2) writes a
marker naming the update and its slot, and (3) replaces those partitions from
the slot with a dynamic partition overwrite. A run that stops after (2) is
finished by repeating (3) from the slot; one that stops before it recomputes
(1) from the table, which is still whole. Two slots take turns, so an update
never writes into the slot that the marker names, and staging never grows.

Only a missing folder counts as an empty table. Any other fault in reading
stops the job and leaves the table as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("slot", T.StringType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark can read."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


class PartitionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column
        self.marker = f"{self.path}/_staged"

    def read(self) -> DataFrame:
        """The table, or an empty one with its schema before the first update."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _staged(self) -> tuple[str, str] | None:
        if not path_exists(self.spark, self.marker):
            return None
        rows = self.spark.read.schema(_MARKER_SCHEMA).json(self.marker).collect()
        return (rows[0].token, rows[0].slot) if rows else None

    def staged_token(self) -> str | None:
        """The update whose new content is staged completely."""
        staged = self._staged()
        return staged[0] if staged else None

    def stage(self, token: str, compute: Callable[[], DataFrame]) -> None:
        """Write ``compute()`` to the free staging slot and mark it as ``token``.

        Skipped when the marked slot already holds ``token`` (a repeated run).
        """
        staged = self._staged()
        if staged and staged[0] == token:
            return
        slot = "b" if staged and staged[1] == "a" else "a"
        # Rows of a partition are put together first, or every task would write a file for each;
        # Spark splits those that are too large for one task.
        rows = compute().select([f.name for f in self.schema]).hint("rebalance", self.partition_column)
        rows.write.mode("overwrite").partitionBy(
            self.partition_column
        ).parquet(f"{self.path}/_staging/{slot}")
        marker = self.spark.createDataFrame([(token, slot)], _MARKER_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").json(self.marker)

    def publish(self) -> None:
        """Replace the table's partitions that are staged."""
        staged = self.spark.read.schema(self.schema).parquet(f"{self.path}/_staging/{self._staged()[1]}")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition_column
        ).parquet(self.path)

    def replace(self, token: str, compute: Callable[[], DataFrame] | None = None) -> None:
        """Replace the partitions present in ``compute()`` by its rows.

        ``token`` names the update; if the slot already holds it (a repeated
        run), the staged rows are used and ``compute`` is not called.
        """
        if compute is None:
            if self.staged_token() != token:
                raise ValueError(f"no staged content for update {token!r}")
        else:
            self.stage(token, compute)
        self.publish()
