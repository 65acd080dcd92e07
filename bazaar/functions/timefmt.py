"""Calendar expressions over UTC instants (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(c))


def month_start(c) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(_col(c), "month")


def month_index(c) -> Column:
    """Months since year 0 (year * 12 + month), for month arithmetic."""
    return F.year(_col(c)) * 12 + F.month(_col(c))


def epoch_micros(c) -> Column:
    return F.unix_micros(_col(c))


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000)).cast("bigint")


def floor_to(c, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding the instant."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
