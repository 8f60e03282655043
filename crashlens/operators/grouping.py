"""Operators that combine DataFrames with a union and a single aggregation instead of joins.

Spark aggregates map-side before the shuffle, so hot keys don't cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.aggregates import any_row, total


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def sum_by_key(parts: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``parts`` and sum each non-key column by key, using 0 where a key has no values.

    This aligns counts as full outer joins would, in a single shuffle. Null keys are grouped too.
    """
    combined = union_all(parts)
    sums = [total(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*sums)


def count_by_key(keys: Sequence[str], **parts: DataFrame) -> DataFrame:
    """Count rows by key, with one count column per DataFrame, named after its keyword argument."""
    return sum_by_key(
        [df.select(*keys, F.lit(1).alias(name)) for name, df in parts.items()], keys
    )


def merge_flags(parts: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``parts`` and aggregate each non-key column by key with a logical OR."""
    combined = union_all(parts)
    flags = [any_row(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*flags)
