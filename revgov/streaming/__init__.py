"""Totals and stock balances kept up to date as late claims, returns and movements land."""

from revgov.streaming.stock import stream_stock_balances
from revgov.streaming.totals import (
    stream_chargebacks_by_receipt_month,
    stream_returns_by_return_month,
    stream_source,
)

__all__ = [
    "stream_chargebacks_by_receipt_month", "stream_returns_by_return_month", "stream_source", "stream_stock_balances",
]
