"""Arithmetic on UTC ``timestamp_ntz`` values without time zone conversion."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the supported timestamp range (years 1 to 9999), in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if outside the years 1 to 9999."""
    in_range = seconds.between(_FIRST_SECOND, _LAST_SECOND)
    return F.when(in_range, epoch() + F.make_dt_interval(secs=seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def day_of(time_col: str) -> Column:
    """Cast the timestamp column ``time_col`` to a date."""
    return F.col(time_col).cast("date")


def hour_of(time_col: str) -> Column:
    """Truncate the timestamp column ``time_col`` to the hour."""
    return day_of(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def month_of(time_col: str) -> Column:
    """Format the date or timestamp column ``time_col`` as ``yyyy-MM``."""
    return F.date_format(day_of(time_col), "yyyy-MM")


def period_number(time_col: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``duration`` for ``time_col``."""
    seconds = Decimal(f"{duration.total_seconds():.6f}")
    return F.floor(seconds_between(epoch(), F.col(time_col)) / F.lit(seconds)).cast(
        "bigint"
    )
