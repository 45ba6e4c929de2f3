"""Run a query's reference SQL in DuckDB and compare it with the Spark result.

Both engines read the same Parquet input tables; DuckDB sees each table as a
view named after it. Rows are compared as multisets after normalising values
(decimals by value, timestamps to naive UTC); column names and types must
match exactly, with DuckDB types mapped to their Spark equivalents.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = (
    "raw_sales", "raw_rebates_govt", "raw_rebates_commercial", "raw_chargebacks_accrual",
    "raw_chargebacks_actual", "raw_distributor_sellthrough", "raw_returns", "raw_market_units",
    "finance_gl", "brand_lookup", "country_lookup", "contract_terms",
)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_type_of(duck_type: str) -> str:
    t = duck_type.upper()
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return {
        "VARCHAR": "string",
        "BIGINT": "bigint",
        "INTEGER": "int",
        "DOUBLE": "double",
        "DATE": "date",
        "BOOLEAN": "boolean",
        "TIMESTAMP WITH TIME ZONE": "timestamp",
        "TIMESTAMP": "timestamp",
    }.get(t, t.lower())


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def run_oracle(con, sql: str):
    rel = con.sql(sql)
    columns = rel.columns
    types = [spark_type_of(str(t)) for t in rel.types]
    rows = [tuple(normalise(v) for v in r) for r in rel.fetchall()]
    return columns, types, rows


def spark_rows(df):
    columns = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    rows = [tuple(normalise(v) for v in r) for r in df.collect()]
    return columns, types, rows


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL's, as messages."""
    problems = []
    s_cols, s_types, s_rows = spark_rows(spark_df)
    o_cols, o_types, o_rows = run_oracle(con, sql)
    if s_cols != o_cols:
        problems.append(f"columns differ: spark={s_cols} sql={o_cols}")
        return problems
    if s_types != o_types:
        diffs = [(c, a, b) for c, a, b in zip(s_cols, s_types, o_types) if a != b]
        problems.append(f"types differ (column, spark, sql): {diffs}")
    s_count, o_count = collections.Counter(s_rows), collections.Counter(o_rows)
    if s_count != o_count:
        only_s = list((s_count - o_count).elements())[:5]
        only_o = list((o_count - s_count).elements())[:5]
        problems.append(
            f"rows differ: spark {len(s_rows)} rows, sql {len(o_rows)} rows; "
            f"only in spark {only_s}; only in sql {only_o}"
        )
    return problems
