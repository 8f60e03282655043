"""Bloom filter prefiltering that lets unaffected rows bypass a shuffle.

The filter is built by an aggregation and broadcast at a bounded size to find candidate rows. Only
candidates are compared by value, so a false positive costs time but doesn't change the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.deduplication import count_duplicates_within_batches
from crashlens.operators.hot_keys import is_small
from crashlens.operators.partitioning import choose_partition_count
from crashlens.sources.workspace import materialize

# Each hash sets three bits of one 64-bit word. At this load the false positive rate is 1%.
HASHES_PER_WORD = 4

# Caps the broadcast at about 100 MB. Once the cap is reached, the false positive rate rises.
MAX_WORDS = 2_000_000

_HASH_COLUMN = "_sieve_hash"


def hash_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash ``columns`` of each row, for use with :func:`split_by_bloom_filter`."""
    return df.select(F.xxhash64(*columns).alias(_HASH_COLUMN))


def find_duplicate_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :func:`hash_rows` hashes that occur more than once. Eagerly counts ``df``."""
    return (
        count_duplicates_within_batches(hash_rows(df, columns), "copies")
        .repartition(choose_partition_count(df.sparkSession, df.count()), _HASH_COLUMN)
        .groupBy(_HASH_COLUMN)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(_HASH_COLUMN)
    )


def split_by_bloom_filter(
    df: DataFrame, columns: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``columns`` may hash to one of ``hashes``, and rows that can't.

    The filter is built eagerly. Each output scans ``df`` without a shuffle.
    """
    hashes = materialize(hashes)
    num_words = min(hashes.count() // HASHES_PER_WORD + 1, MAX_WORDS)
    word_idx = F.shiftrightunsigned(_HASH_COLUMN, 18) % num_words
    mask = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {n}) & 63))")
            for n in (0, 6, 12)
        ),
    )
    words = materialize(
        hashes.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = (
        df.withColumn(_HASH_COLUMN, F.xxhash64(*columns))
        .withColumn("_word", word_idx)
        .join(F.broadcast(words), "_word", "left")
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def deduplicate_with_bloom_filter(
    df: DataFrame, hash_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``df.distinct()``, but skip the shuffle for nearly all unique rows.

    ``df`` is scanned three times. Pass high-cardinality ``hash_columns`` to read only those columns
    in the first pass; they don't need to form a unique key.
    """
    if is_small(df):
        return df.distinct()
    columns = hash_columns or df.columns
    candidates, unique_rows = split_by_bloom_filter(
        df, columns, find_duplicate_hashes(df, columns)
    )
    return unique_rows.union(candidates.distinct())
