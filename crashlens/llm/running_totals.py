"""Running totals over groups of any size, without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4


def get_range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to spread a group evenly across shuffle partitions."""
    return RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_to_range(hash_col: str, num_ranges: int) -> Column:
    """Map a 64-bit hash to a range id, preserving hash order for any number of ranges."""
    return F.floor(F.col(hash_col) / 2.0**64 * num_ranges)


def with_exclusive_running_total(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the preceding rows in the same group.

    The first of ``order_cols`` is the range id that subdivides each group. Each range is summed by
    one task and offset by the totals of the preceding ranges. The range id and ``group_cols`` must
    not be null. ``df`` is read twice, so it should be materialized.
    """
    range_keys = [*group_cols, order_cols[0]]
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*group_cols).orderBy(order_cols[0]).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*range_keys).orderBy(*order_cols[1:]).rowsBetween(*frame)
    )
    range_offsets = (
        df.groupBy(*range_keys)
        .agg(F.sum(value).alias(name))
        .withColumn(name, F.zeroifnull(F.sum(name).over(preceding_ranges)))
    )
    running_total = F.col(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
    return df.join(range_offsets, range_keys).withColumn(name, running_total)
