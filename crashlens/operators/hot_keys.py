"""Skew detection: find join keys with too many rows for one task and compute their salt counts.

Both ``salts_by_*`` functions count eagerly and return an expression for the number of salts that a
row's key needs, which is 1 for most keys. They return None if no key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are counted in this many hash buckets, which bounds the data shuffled and collected.
NUM_BUCKETS = 4096

# Keys with fewer rows than this are never worth salting.
MIN_ROWS_PER_SALT = 500


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the auto-broadcast threshold.

    Does not trigger a job. Returns False if the size is unknown.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def salts_by_bucket(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Compute salt counts per bucket in one cheap pass. Every key in a hot bucket is salted."""
    hot_buckets, _ = _find_hot_buckets(rows, keys)
    if not hot_buckets:
        return None
    salt_counts = F.create_map(*map(F.lit, chain.from_iterable(hot_buckets.items())))
    return F.coalesce(F.try_element_at(salt_counts, bucket_of(keys)), F.lit(1))


def salts_by_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Compute salt counts per key with a second pass over hot buckets. Only hot keys are salted."""
    hot_buckets, rows_per_salt = _find_hot_buckets(rows, keys)
    if not hot_buckets:
        return None
    counts = rows.filter(bucket_of(keys).isin(*hot_buckets)).groupBy(*keys).count()
    key_type = counts.select(*keys).schema.toNullable()

    def matches_key(values: list) -> Column:
        return F.struct(*keys) == F.struct(*map(F.lit, values)).cast(key_type)

    # Safe to collect: each hot key exceeds a fixed row share, so there are fewer than NUM_BUCKETS.
    cases = [
        F.when(matches_key(values), math.ceil(count / rows_per_salt))
        for *values, count in counts.filter(F.col("count") > rows_per_salt).collect()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def count_rows_by_bucket(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the row count of each non-empty bucket."""
    return dict(rows.groupBy(bucket_of(keys)).count().collect())


def hot_load(row_count: int, num_partitions: int) -> float:
    """Return the size above which a bucket is hot, given the total row and partition counts."""
    # With at most half as many splits as buckets, replication at most doubles the other side.
    num_splits = min(4 * num_partitions, NUM_BUCKETS // 2)
    return max(row_count / num_splits, MIN_ROWS_PER_SALT)


def _find_hot_buckets(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], float]:
    """Return the salt count of each hot bucket and the target number of rows per salt."""
    bucket_counts = count_rows_by_bucket(rows, keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = hot_load(sum(bucket_counts.values()), num_partitions)
    hot_buckets = {
        bucket: math.ceil(count / rows_per_salt)
        for bucket, count in sorted(bucket_counts.items())
        if count > rows_per_salt
    }
    return hot_buckets, rows_per_salt


def bucket_of(keys: Sequence[str]) -> Column:
    """Return the hash bucket for a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS)).cast("int")
