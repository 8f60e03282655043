"""Deterministic ranking of aggregated rows by descending score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import lookup_join
from crashlens.sources.workspace import materialize


def top_k(df: DataFrame, score: str, k: int, tie: str) -> DataFrame:
    """Return the top ``k`` rows in order, breaking ties by ``tie`` ascending, nulls first."""
    return df.orderBy(F.desc(score), tie).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], score: str, k: int, tie: str
) -> DataFrame:
    """Return each group's top ``k`` rows with a 1-based ``place``, ranked as in :func:`top_k`."""
    window = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def filter_by_dense_rank(
    df: DataFrame, score: str, first: int, last: int, group: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose global or per-group dense ``rank`` is from ``first`` to ``last`` inclusive.

    All ties are kept. Each task emits only its local top ``last`` ranks, so the shuffle is small
    even without a group.
    """
    window = Window.partitionBy(*group).orderBy(F.desc(score))
    ranked = df.withColumn("rank", F.dense_rank().over(window))
    return ranked.filter(F.col("rank").between(first, last))


def with_dense_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add a dense ``rank`` column, ordered by ``count_col`` descending.

    Only the distinct counts are sorted in a single partition. Counts that sum to n have at most
    sqrt(2n) distinct values, about 1.4 million for a trillion rows.
    """
    rank = F.dense_rank().over(Window.orderBy(F.desc(count_col)))
    return lookup_join(
        df, df.select(count_col).distinct().withColumn("rank", rank), [count_col]
    )


def with_row_number(df: DataFrame, score: str, tie: str) -> DataFrame:
    """Add a 1-based global row number as ``place``, breaking ties as in :func:`top_k`.

    The rows are range-partitioned and eagerly materialized. Each partition is numbered
    independently, and only the partition sizes go through a single task to compute offsets.
    """
    order = F.desc(score), F.col(tie)
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    row_num = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    numbered = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        "place", row_num
    )
    return numbered.drop("_range", "_before")


def top_k_values(
    df: DataFrame, column: str, k: int, count_alias: str, weight: str | None = None
) -> DataFrame:
    """Return the top ``k`` values of ``column``, including null, by row count or total ``weight``.

    The result has a broadcast hint. Inner join with it to filter rows to these values.
    """
    count = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(column).agg(count.alias(count_alias))
    return F.broadcast(top_k(counts, count_alias, k, tie=column))
