"""The finance ledger extract, typed for reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgov.schemas import RAW_SCHEMAS
from revgov.sources.tables import MissingColumnError, scan_raw_table


def load_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the ledger with a declared schema and type ``gl_month`` as a DATE.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (a CSV with a header row, as finance
    exports it). Rows are neither filtered nor deduplicated. A month that is
    not a valid ``yyyy-MM-dd`` date makes the job fail when it runs, rather
    than becoming NULL; a missing column fails at once.
    """
    if fmt == "parquet":
        raw = scan_raw_table(spark, path, "finance_gl")
    elif fmt == "csv":
        schema = RAW_SCHEMAS["finance_gl"]
        raw = (
            spark.read.option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .schema(schema)
            .csv(path)
        )
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in schema if f.name not in header]
        if missing:
            raise MissingColumnError(f"ledger at {path} lacks columns {missing}")
    else:
        raise ValueError(f"unsupported ledger format {fmt!r}")

    text = F.col("gl_month")
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    # Strict: the text must parse and print back unchanged, e.g. '2024-1-01' fails.
    valid = parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == text)
    checked = F.when(text.isNull(), F.lit(None).cast("date")).when(valid, parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed ledger month: "), text)).cast("date")
    )
    return raw.select(
        "brand_id",
        "country_id",
        checked.alias("gl_month"),
        "gl_gross_revenue",
        "gl_net_revenue",
    )
