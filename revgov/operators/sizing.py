"""Size-checked broadcast joins.

A lookup is broadcast to every executor only after counting that it is small.
Past the bound the join stays a shuffle join, which AQE may still turn into a
broadcast at run time from the measured shuffle size. Each task of the count
sends one number, whatever the size of the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 bytes a row for the narrow lookups used here: ~50 MB broadcast.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.count() <= max_rows else df
