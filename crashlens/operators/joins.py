"""Skew-tolerant equi-joins. Null keys never match.

:func:`lookup_join` is for evenly distributed keys, and leaves occasional skew to adaptive query
execution (AQE). :func:`salted_join` is for keys that are expected to be skewed, and runs an extra
counting pass to salt them. Neither forces a broadcast; :mod:`crashlens.operators.broadcasts` does.
A plain join is sufficient when both sides are already reduced to a few rows per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.grouping import union_all
from crashlens.operators.hot_keys import (
    count_rows_by_bucket,
    hot_load,
    is_small,
    salts_by_bucket,
    salts_by_key,
)
from crashlens.operators.partitioning import choose_partition_count


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join to a ``lookup`` that has one or a few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a lookup that
    was just grouped by ``keys`` wouldn't be shuffled again. Adding the key hash to the join keys
    forces that shuffle. Deduplicate ``rows`` first: Spark detects skew by compressed size, so a
    million identical rows look small.
    """
    key_hash = F.hash(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


@dataclass(frozen=True)
class SkewAwarePartitioner:
    """Minimizes shuffles when deduplicating, grouping and joining on the same ``keys``.

    If no key is hot, :meth:`gather` shuffles a table once and all three steps reuse that
    partitioning. Otherwise each step has its own shuffle, which pre-aggregates or splits hot keys.
    If the rows were counted, ``partitions`` is sized so that each fits in a small hash table.
    """

    keys: Sequence[str]
    has_hot_key: bool = True
    partitions: int | None = None

    @classmethod
    def measured(cls, keys: Sequence[str], *tables: DataFrame) -> SkewAwarePartitioner:
        """Build a partitioner by eagerly counting the keys of ``tables``, reading no other columns.

        Counting is skipped if all tables are small enough to broadcast, as each fits in one task.
        """
        if all(map(is_small, tables)):
            return cls(keys, has_hot_key=False)
        keys_df = union_all(table.select(*keys) for table in tables)
        bucket_counts = count_rows_by_bucket(keys_df, keys).values()
        spark = keys_df.sparkSession
        skew_threshold = hot_load(
            sum(bucket_counts), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls(
            keys,
            max(bucket_counts, default=0) > skew_threshold,
            choose_partition_count(spark, sum(bucket_counts)),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        if self.has_hot_key:
            return rows
        if self.partitions:
            return rows.repartition(self.partitions, *self.keys)
        return rows.repartition(*self.keys)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Like :func:`lookup_join`, for two DataFrames already passed through :meth:`gather`."""
        if self.has_hot_key:
            return lookup_join(rows, lookup, self.keys, how)
        if self.partitions:
            lookup = lookup.hint("shuffle_hash")
        return rows.join(lookup, list(self.keys), how)

    def with_match(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Semi join ``rows`` to ``other``. Duplicate rows may or may not be removed."""
        keys_df = other.select(*self.keys)
        if self.has_hot_key:
            return lookup_join(
                rows.distinct(), keys_df.distinct(), self.keys, "left_semi"
            )
        return rows.join(keys_df, list(self.keys), "left_semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    gauge: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, but salt hot keys to spread their rows across tasks.

    Only lookup rows in hot buckets are replicated. Keys are counted eagerly in ``rows`` or, if
    given, in ``gauge``, a proxy table that is cheaper to read and has a similar key distribution.
    """
    salt_count = salts_by_bucket(rows if gauge is None else gauge, keys)
    if salt_count is None:
        return lookup_join(rows, lookup, keys, how)
    salted_rows = rows.withColumn("_salt", _deterministic_salt(salt_count))
    replicated_lookup = lookup.withColumn("_salt", _explode_salts(salt_count))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@contextmanager
def prepared_left_join(
    lookup: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that left joins to ``lookup``, e.g. in each streaming micro-batch.

    The lookup is partitioned, sorted and cached until the context exits, so each join shuffles only
    the left side. Reduce that side to a few rows per key and task first.
    """
    cached = lookup.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        yield lambda rows: rows.join(cached, list(keys), "left")
    finally:
        cached.unpersist()


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, no group has to fit in one task.

    ``rows`` is read three times, so it should be materialized.
    """
    return salted_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def distinct_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate both sides and full outer join them.

    Keys are counted eagerly. If none is hot, deduplication and the join share a single shuffle of
    each side.

    Spark can't split a hot key in a full outer join, so the skewed side is salted and the other
    side's rows for that key are replicated across the salts. Those rows are known to have matches,
    so a replica with no match for its own salt is dropped.
    """
    left_salt_count = salts_by_key(left, keys)
    right_salt_count = salts_by_key(right, keys)
    if left_salt_count is None and right_salt_count is None:
        left = left.repartition(*keys)
        right = right.repartition(*keys)
        return left.distinct().join(right.distinct(), list(keys), "full")

    salted_left = _salt_and_replicate(
        left.distinct(), keys, "left", left_salt_count, "right", right_salt_count
    )
    salted_right = _salt_and_replicate(
        right.distinct(), keys, "right", right_salt_count, "left", left_salt_count
    )
    joined = salted_left.join(
        salted_right, [*keys, "_left_salt", "_right_salt"], "full"
    )
    is_matched = F.isnotnull("_left_copies") & F.isnotnull("_right_copies")
    is_unreplicated = F.coalesce("_left_copies", "_right_copies") == 1
    helper_cols = ["_left_salt", "_right_salt", "_left_copies", "_right_copies"]
    return joined.filter(is_matched | is_unreplicated).drop(*helper_cols)


def _salt_and_replicate(
    rows: DataFrame,
    keys: Sequence[str],
    side: str,
    salt_count: Column | None,
    other_side: str,
    other_salt_count: Column | None,
) -> DataFrame:
    """Salt one side of a full outer join and replicate it across the other side's salts."""
    salt_count = _salt_count_or_one(salt_count)
    other_salt_count = _salt_count_or_one(other_salt_count)
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    return (
        rows.withColumn(f"_{side}_salt", _deterministic_salt(salt_count))
        .withColumn(
            f"_{side}_copies", F.when(has_null_key, 1).otherwise(other_salt_count)
        )
        .withColumn(f"_{other_side}_salt", _explode_salts(F.col(f"_{side}_copies")))
    )


def _salt_count_or_one(salt_count: Column | None) -> Column:
    return F.lit(1) if salt_count is None else salt_count


def _deterministic_salt(salt_count: Column) -> Column:
    """Derive a salt from the row's hash so that a retried task assigns the same salt."""
    return F.when(
        salt_count > 1, F.pmod(F.xxhash64("*"), salt_count).cast("int")
    ).otherwise(0)


def _explode_salts(salt_count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), salt_count - 1))
