"""Publish the tables of a build together, so that readers never mix two builds.

Each build writes to a folder of its own. When all its tables are complete, one row
is appended to the list of published builds; from then on readers find the new build.
A build that stops on the way leaves no row, and the one before stays in use. Readers
that hold an older build keep reading it, because nothing is overwritten. Folders of
older builds can be deleted once nobody reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW = "published_at timestamp, build string, tables array<string>, inputs string"


@dataclass(frozen=True)
class Version:
    """A published build: its folder, its tables as ``layer/name``, and the state of its inputs."""

    folder: str
    tables: tuple[str, ...]
    inputs: str | None

    def path(self, table: str) -> str:
        if table not in self.tables:
            raise KeyError(f"{table} is not in the build at {self.folder}; it has {', '.join(self.tables)}")
        return f"{self.folder}/{table}"


def new_build(root: str) -> str:
    """A folder under ``root`` for the tables of one build."""
    return f"{root.rstrip('/')}/builds/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str, tables: list[str], inputs: str | None = None) -> Version:
    """Make a complete build the one that readers find. It takes effect with a single new file."""
    row = (dt.datetime.now(dt.timezone.utc), folder.rsplit("/", 1)[1], tables, inputs)
    spark.createDataFrame([row], _ROW).coalesce(1).write.mode("append").parquet(_log(root))
    return Version(folder, tuple(tables), inputs)


def current(spark: SparkSession, root: str) -> Version | None:
    """The build published last, or None."""
    try:
        rows = spark.read.schema(_ROW).parquet(_log(root))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = rows.orderBy(F.desc("published_at"), F.desc("build")).first()
    return last and Version(f"{root.rstrip('/')}/builds/{last.build}", tuple(last.tables), last.inputs)


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of change of all files under ``paths``.

    Only the folders are listed; no file is read.
    """
    files: DataFrame = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(mark)).first()
    return f"{count}:{total}"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/published"
