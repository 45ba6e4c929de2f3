"""Column helpers shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from revgov.functions.numeric import div_round, pct, z, to_double, round_money
from revgov.functions.periods import period_start, month_index, month_text, utc_date, GRAINS

__all__ = [
    "div_round",
    "pct",
    "z",
    "to_double",
    "round_money",
    "period_start",
    "month_index",
    "month_text",
    "utc_date",
    "GRAINS",
]
