"""Typed reads of the raw input tables.

An input folder holds one Parquet table per name, ``<folder>/<name>.parquet``
(a file or a directory of part files). Each read declares the table's schema:
a missing column fails the job at once, and every column is cast to its
declared type at the boundary, so later operators can rely on the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.schemas import RAW_SCHEMAS

class MissingColumnError(ValueError):
    """A raw table lacks a column its declared schema requires."""


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside an input folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored at ``path`` with its declared schema.

    Extra columns are dropped, declared columns are cast to their declared
    types, and a missing declared column raises :class:`MissingColumnError`.
    """
    try:
        schema = RAW_SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown raw table {name!r}; known: {sorted(RAW_SCHEMAS)}") from None
    found = spark.read.parquet(path)
    missing = [field.name for field in schema if field.name not in found.columns]
    if missing:
        raise MissingColumnError(f"{name} at {path} lacks columns {missing}")
    return found.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


class RawTables:
    """The raw inputs of one input folder, read lazily and once per name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_raw_table(self.spark, table_path(self.source_dir, name), name)
        return self._frames[name]

    def replaced(self, name: str, rows: DataFrame) -> RawTables:
        """The same tables with ``rows`` in place of table ``name``."""
        tables = RawTables(self.spark, self.source_dir)
        tables._frames = {**self._frames, name: rows}
        return tables

    @property
    def sales(self) -> DataFrame:
        return self.get("raw_sales")

    @property
    def rebates_govt(self) -> DataFrame:
        return self.get("raw_rebates_govt")

    @property
    def rebates_commercial(self) -> DataFrame:
        return self.get("raw_rebates_commercial")

    @property
    def chargebacks_accrual(self) -> DataFrame:
        return self.get("raw_chargebacks_accrual")

    @property
    def chargebacks_actual(self) -> DataFrame:
        return self.get("raw_chargebacks_actual")

    @property
    def sellthrough(self) -> DataFrame:
        return self.get("raw_distributor_sellthrough")

    @property
    def returns(self) -> DataFrame:
        return self.get("raw_returns")

    @property
    def market_units(self) -> DataFrame:
        return self.get("raw_market_units")

    @property
    def finance_gl(self) -> DataFrame:
        return self.get("finance_gl")

    @property
    def brand_lookup(self) -> DataFrame:
        return self.get("brand_lookup")

    @property
    def country_lookup(self) -> DataFrame:
        return self.get("country_lookup")

    @property
    def contract_terms(self) -> DataFrame:
        return self.get("contract_terms")
