"""Where jobs store their tables, and how they write and read them back.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, one sub-folder per input folder, so every executor
can read what another wrote and a lost executor loses no stored result.
Writing a table and reading it back also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.operators.skew import SALT

#: Files that one brand's rows are spread over, at most.
SPLITS = 8


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one. A local session without it gets a new temporary
    folder, which it keeps for later calls as the context's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revgov-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The folder holding tables built from one input folder."""
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/revgov/{tag}"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, fully replacing it, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_dir(spark: SparkSession, source_dir: str, job: str, fresh: bool = False) -> str:
    """A job's own folder under the warehouse root.

    Jobs never share a folder, so they can run side by side. ``fresh`` adds a
    new unique sub-folder, for runs whose saved progress must start empty.
    """
    path = f"{warehouse_root(spark, source_dir)}/{job}"
    return f"{path}/{uuid.uuid4().hex}" if fresh else path


def store_by_brand(
    df: DataFrame, path: str, files: int | None = None, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Store ``df`` with the rows of a brand name close together, and read it back.

    Each brand's rows go to at most ``SPLITS`` files, sorted by name. Statistics and
    dictionaries in the files then let a scan for some names skip all others. Rows
    are dealt by all their columns, so neither a large brand nor a frequent sale is
    written by one task. A salt column, which tells equal rows apart, is not stored.
    Spark chooses the number of files by their size unless ``files`` is given.
    ``finish`` turns the dealt rows into those to store, so that columns which it
    derives row by row are neither shuffled nor sorted.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(SPLITS))
    rows = df.repartition("brand_name", part) if files is None else df.repartition(files, "brand_name", part)
    rows = finish(rows.sortWithinPartitions("brand_name")).drop(SALT)
    rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)
