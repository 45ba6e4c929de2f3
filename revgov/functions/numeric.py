"""Exact decimal helpers.

Governed figures are money, so every rounding step works on exact decimals
or integers and rounds half away from zero. Doubles appear only in the last
projection of a result, as a presentation type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


_EXACT = "decimal(38,4)"


def z(column: Column | str) -> Column:
    """The value, or 0 when it is NULL or its row was not matched."""
    return F.coalesce(_col(column), F.lit(0))


def div_round(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Operands have up to 4 decimal places. The quotient is computed as a whole
    number, without a remainder, so the rounding decision is exact for scaled
    quotients of up to 32 digits. The
    result is a DECIMAL(38, places); it is NULL when the denominator is 0 or
    NULL, or when the numerator is NULL.
    """
    if places < 0:
        raise ValueError("places must be 0 or more")
    # A zero divisor becomes NULL before dividing, so no branch can raise.
    n, d = _col(numerator).cast(_EXACT), _col(denominator)
    d = F.when(d != 0, d).cast(_EXACT)
    # Half a divisor more, away from zero, makes cutting off the fraction round it. Both are doubled to stay exact.
    raised = n * F.lit(2 * 10**places) + F.when((n < 0) != (d < 0), -d).otherwise(d)
    # Without the remainder the quotient is a whole number, so dividing is exact.
    value = ((raised - raised % (d * 2)) / (d * 2)).cast("decimal(38,0)")
    if places:
        value = value * F.lit(Decimal(1).scaleb(-places))
    return value.cast(f"decimal(38,{places})")


def pct(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero.

    NULL when the denominator is 0 or NULL. The sign follows the operands, so
    a negative base gives a negative percentage.
    """
    return div_round(_col(numerator) * F.lit(100), denominator, places)


def round_money(column: Column | str, places: int = 0) -> Column:
    """Round a decimal half away from zero and widen it to DECIMAL(38, places)."""
    return F.round(_col(column), places).cast(f"decimal(38,{places})")


def to_double(column: Column | str) -> Column:
    """Present an exact decimal as a DOUBLE (the nearest double to it)."""
    return _col(column).cast("double")


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
