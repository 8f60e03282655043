"""Scale the shuffle partition count with the data to bound memory per task.

Adaptive query execution only coalesces partitions, based on their compressed size. An aggregation
with about as many groups as rows needs many times that size for its hash table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.deduplication import deduplicate_within_batches
from crashlens.operators.hot_keys import count_rows_by_bucket, bucket_of, hot_load

ROWS_PER_TASK = 400_000

# Holds the partition id assigned to each row.
PARTITION_COLUMN = "_part"


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return enough partitions to average at most ``ROWS_PER_TASK`` rows each.

    The minimum is the session's shuffle partition count, capped at twice the default parallelism.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(configured, 2 * spark.sparkContext.defaultParallelism)
    return max(min_partitions, math.ceil(row_count / ROWS_PER_TASK))


@dataclass(frozen=True)
class BoundedPartitioner:
    """Hash partitioner that bounds partition size by salting hot keys across all partitions."""

    keys: Sequence[str]
    partitions: int
    hot_buckets: Sequence[int]

    @classmethod
    def measured(cls, df: DataFrame, keys: Sequence[str]) -> BoundedPartitioner:
        """Build a partitioner from the key distribution. Eagerly scans only the key columns."""
        counts = count_rows_by_bucket(df, keys)
        row_count = sum(counts.values())
        partitions = choose_partition_count(df.sparkSession, row_count)
        threshold = hot_load(row_count, partitions)
        return cls(
            keys,
            partitions,
            sorted(bucket for bucket, n in counts.items() if n > threshold),
        )

    def deal(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Repartition ``df`` and add ``PARTITION_COLUMN``. Duplicates may or may not be dropped.

        Rows with equal keys and ``salt_columns`` go to the same partition. An aggregation whose
        keys include ``PARTITION_COLUMN`` needs no further shuffle, and produces one subtotal per
        partition for each hot key.
        """
        key_hash = F.hash(*self.keys)
        if self.hot_buckets:
            df = deduplicate_within_batches(df)
            is_hot = bucket_of(self.keys).isin(*self.hot_buckets)
            key_hash = F.when(is_hot, F.hash(*self.keys, *salt_columns)).otherwise(
                key_hash
            )
        assigned = df.withColumn(
            PARTITION_COLUMN, F.pmod(key_hash, F.lit(self.partitions))
        )
        return assigned.repartitionById(self.partitions, PARTITION_COLUMN)
