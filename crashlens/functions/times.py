"""Arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    since_epoch = F.col(timestamp_col) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` using exact integer arithmetic."""
    return value - F.pmod(value, F.lit(step))
