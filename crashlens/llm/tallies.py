"""Aggregate counts of hashed keys across the shards of a host.

There is about one key per word in the corpus, so keys are shuffled as packed arrays, not as rows.
A host's keys are hashed into buckets, whose number scales with its size. One task sums each bucket.
"""

from __future__ import annotations

import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.arrays import sizes_to_offsets

PACKED_COUNTS_SCHEMA = "host bigint, shard bigint, bucket bigint, tally binary"

# Each bucket holds roughly this many shards' worth of keys.
SHARDS_PER_BUCKET = 4


class KeyCounts(NamedTuple):
    """Unsigned 64-bit ``keys`` in ascending order, and their ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> KeyCounts:
        byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(16, -1)
        deltas, counts = byte_planes.T.copy().view("<u8").T
        return cls(np.cumsum(deltas), counts.astype(np.int64))

    @classmethod
    def received(cls, table: pa.Table) -> KeyCounts:
        """Unpack and merge the output of :func:`aggregate_shard_counts` for one shard."""
        keys, counts, _ = _unpack_counts(table)
        order = np.argsort(keys)
        return cls(keys[order], counts[order])

    def pack(self) -> bytes:
        """Serialize to compressed bytes, delta-encoding the keys.

        Deltas and counts are small, so their high bytes are grouped to improve compression.
        """
        deltas = np.diff(self.keys, prepend=np.uint64(0))
        values = np.column_stack([deltas.astype("<u8"), self.counts.astype("<u8")])
        compressor = zlib.compressobj(strategy=zlib.Z_RLE)
        return (
            compressor.compress(values.view(np.uint8).T.tobytes()) + compressor.flush()
        )

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count for each of ``keys``, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


def pack_shard_counts(
    shard: pa.Table, bucket_hashes: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack the key counts of one of a host's shards into one row per non-empty bucket.

    ``shard`` supplies the ``host``, ``shard`` and ``shards`` columns. ``bucket_hashes`` determines
    the bucket of each key.
    """
    host, shard_id, num_shards = (
        shard[name][0].as_py() for name in ("host", "shard", "shards")
    )
    buckets = (bucket_hashes % np.uint64(-(-num_shards // SHARDS_PER_BUCKET))).astype(
        np.int64
    )
    order = np.argsort(keys)
    order = order[np.argsort(buckets[order], kind="stable")]
    nonempty_buckets, sizes = np.unique(buckets, return_counts=True)
    indices_by_bucket = [
        order[start:stop] for start, stop in pairwise(sizes_to_offsets(sizes))
    ]
    return pa.table(
        {
            "host": np.full(len(indices_by_bucket), host, np.int64),
            "shard": np.full(len(indices_by_bucket), shard_id, np.int64),
            "bucket": nonempty_buckets,
            "tally": pa.array(
                [KeyCounts(keys[idx], counts[idx]).pack() for idx in indices_by_bucket],
                pa.binary(),
            ),
        }
    )


def aggregate_shard_counts(shard_counts: DataFrame) -> DataFrame:
    """Return host-wide totals for each shard's keys, as one ``tally`` per ``shard`` and bucket.

    Totals that are at most 1, or do not exceed the shard's own count, are omitted.
    """
    return shard_counts.groupBy("host", "bucket").applyInArrow(
        _sum_bucket, "shard bigint, tally binary"
    )


def _sum_bucket(bucket: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_counts(bucket)
    _, key_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_ids, counts).astype(np.int64)[key_ids]
    output_indices = np.flatnonzero(totals > np.maximum(counts, 1))
    indices_by_shard = np.split(
        output_indices, np.searchsorted(output_indices, offsets[1:-1])
    )
    packed = [
        KeyCounts(keys[idx], totals[idx]).pack() if len(idx) else None
        for idx in indices_by_shard
    ]
    return (
        bucket.select(["shard"])
        .append_column("tally", pa.array(packed, "binary"))
        .drop_null()
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack every non-null ``tally`` into concatenated keys and counts, plus start offsets."""
    parts = list(map(KeyCounts.unpack, table["tally"].drop_null().to_pylist()))
    keys = np.concatenate([np.zeros(0, np.uint64), *(part.keys for part in parts)])
    counts = np.concatenate([np.zeros(0, np.int64), *(part.counts for part in parts)])
    return keys, counts, sizes_to_offsets([len(part.keys) for part in parts])
