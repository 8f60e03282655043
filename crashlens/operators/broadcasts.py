"""Joins to a side that is usually small, though nothing guarantees it.

Each broadcasts that side only after its size was counted, and has a way by shuffle beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.aggregates import total
from crashlens.operators.grouping import count_by_key
from crashlens.operators.joins import lookup_join, salted_join
from crashlens.operators.sieves import hash_rows, split_by_bloom_filter
from crashlens.sources.workspace import materialize

# The most rows of numeric keys that are broadcast; their hash table takes about 200 MB.
MAX_BROADCAST_KEYS = 2_000_000

# The most rows of a few numbers each that are broadcast, which is about 30 MB.
MAX_BROADCAST_ROWS = 250_000

# The most that is broadcast of rows with text, counting that text and this much for each row.
MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 150


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Semi or anti join to distinct numeric ``keys``, of which there are ``key_count`` at most.

    If they are few enough they are broadcast, so that ``rows`` stay where they are.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, how)
    return lookup_join(rows, keys, keys.columns, how)


def join_by_row_count(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a stored table with a few numbers per row. It is counted, and broadcast if small."""
    if stored.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(stored), list(keys), how)
    return lookup_join(rows, stored, keys, how)


def find_new_rows(rows: DataFrame, row_count: int, stored: DataFrame) -> DataFrame:
    """The distinct ones of ``row_count`` rows that equal no stored row, nulls being equal.

    The stored rows are sifted by the hashes of the new ones where they lie, and only those that
    pass are shuffled for the exact comparison. Of very many new rows, a Bloom filter is broadcast
    in place of the hashes.
    """
    if row_count == 0:
        return rows
    if row_count <= MAX_BROADCAST_KEYS:
        row_hash = F.xxhash64(*rows.columns).alias("_row_hash")
        hashes = F.broadcast(rows.select(row_hash))
        stored = stored.select("*", row_hash).join(hashes, "_row_hash", "left_semi")
    else:
        stored, _ = split_by_bloom_filter(
            stored, rows.columns, hash_rows(rows, rows.columns)
        )
    seen = count_by_key(rows.columns, _new=rows, _stored=stored)
    return seen.filter(F.col("_stored") == 0).select(*rows.columns)


def join_lookup(
    rows: DataFrame, dictionary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table of wordings or codes, which is usually small and has some very hot keys."""
    dictionary = materialize(dictionary)
    if fits_broadcast(dictionary):
        return rows.join(F.broadcast(dictionary), list(keys), how)
    return salted_join(rows, dictionary, keys, how)


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether rows are small enough to broadcast. They are measured right away."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return stored.select(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES
