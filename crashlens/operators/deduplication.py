"""Row deduplication that avoids shuffling columns not needed downstream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two 64-bit hashes. Among a trillion rows, the probability that any two distinct rows collide on
# both is about one in 10**15.
FINGERPRINT = ("_row_hash_1", "_row_hash_2")


def select_with_fingerprint(
    df: DataFrame, output_cols: Sequence[Column | str]
) -> DataFrame:
    """Select ``output_cols`` and a ``FINGERPRINT`` computed over all input columns."""
    # Spark's hash functions skip nulls, so ("A", null) would otherwise collide with (null, "A").
    null_mask_hash = F.xxhash64(*map(F.isnull, df.columns))
    hashes = [
        F.xxhash64(F.lit(name), null_mask_hash, "*").alias(name) for name in FINGERPRINT
    ]
    return df.select(*output_cols, *hashes)


def deduplicate_rows(df: DataFrame, output_cols: Sequence[Column | str]) -> DataFrame:
    """Return the equivalent of ``df.distinct().select(*output_cols)`` for batch or streaming input.

    On the crash tables this takes just over half the time. Streaming state holds 16 bytes per
    distinct row, regardless of row width.
    """
    fingerprinted = select_with_fingerprint(df, output_cols)
    if df.isStreaming:
        return (
            deduplicate_within_batches(fingerprinted)
            .dropDuplicates(list(FINGERPRINT))
            .drop(*FINGERPRINT)
        )
    return fingerprinted.distinct().drop(*FINGERPRINT)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Batch ``distinct`` deduplicates map-side first. Streaming ``distinct`` doesn't, and could send
    millions of duplicates of one row to a single task. This reduces them to about one per 10,000.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def count_duplicates_within_batches(df: DataFrame, count_col: str) -> DataFrame:
    """Like :func:`deduplicate_within_batches`, but add each row's batch count as ``count_col``."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": count_col}
            )
            yield from counts.select([*batch.column_names, count_col]).to_batches()

    return df.mapInArrow(
        count_duplicates, df.schema.toNullable().add(count_col, "long")
    )
