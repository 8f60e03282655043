"""Shared aggregate expressions. All use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def any_row(condition: Column | str) -> Column:
    """Return whether any row satisfies ``condition``; false for empty or all-null input."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def share(condition: Column | str) -> Column:
    """Return the fraction of rows in a group that satisfy ``condition``."""
    return F.count_if(condition) / F.count("*")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value."""
    return F.min_by(
        value_col,
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col)),
    )
