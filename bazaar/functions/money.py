"""Exact money arithmetic in decimals.

Amounts are decimals; sums stay exact and are rounded half up to cents only at
the end, then cast to the report type ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Round half up to cents and cast to decimal(18,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def exact_sum(c) -> Column:
    """Exact decimal sum as decimal(18,2)."""
    return F.sum(_col(c)).cast(MONEY)


def line_gross(quantity="quantity", unit_price="unit_price") -> Column:
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price)


def line_net(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """quantity * unit_price * (1 - discount), a missing discount read as none."""
    return line_gross(quantity, unit_price) * (F.lit(1) - F.coalesce(_col(discount), F.lit(0).cast("decimal(4,3)")))
