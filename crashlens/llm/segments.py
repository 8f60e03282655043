"""Split texts into segments so that identical byte windows can be shuffled to the same task.

A window's anchor is its minimizer: the minimum hash of its 32-byte n-grams. Identical windows
therefore have the same anchor. A segment is a run of consecutive windows that share an anchor.
Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from crashlens.llm.arrays import (
    flatten_strings,
    sizes_to_offsets,
    offsets_to_parent_indices,
    places,
    slice_text_batches,
)

NGRAM_BYTES = 32

# Size of the common n-gram lookup table, and the minimum document frequency within the sample.
_COMMON_NGRAM_SLOTS = 2**21
_COMMON_NGRAM_MIN_DOCS = 4

# Odd multipliers, one for each hash width: 8, 16 and 32 bytes.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Small enough for a slice's hashes to fit in the CPU cache.
_SLICE_BYTES = 2**17


def find_common_ngrams(sample: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table flagging n-grams that occur in several distinct sampled texts."""
    hashes_per_text = [
        np.unique(_hash_ngrams(np.frombuffer(text, np.uint8))) for text in set(sample)
    ]
    all_hashes = np.concatenate([np.empty(0, np.uint64), *hashes_per_text])
    unique_hashes, doc_counts = np.unique(all_hashes, return_counts=True)
    table = np.zeros(_COMMON_NGRAM_SLOTS, bool)
    table[_hash_to_slots(unique_hashes[doc_counts >= _COMMON_NGRAM_MIN_DOCS])] = True
    return table


def hash_contents(strings: Iterable[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def cut_segments(
    batches: Iterator[pa.RecordBatch], window: int, common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``text`` into one row per segment.

    Each segment has an ``anchor``, a ``content`` hash, a ``start`` and a ``size``, and is flagged
    ``periodic`` if it may contain the same window twice. A ``common`` n-gram is used as an anchor
    only if the window has no alternative, which prevents boilerplate from causing partition skew.
    """
    for batch in slice_text_batches(batches, slice_bytes=_SLICE_BYTES):
        data, offsets = flatten_strings(batch["text"])
        if len(data) < window:
            continue
        anchors = _compute_window_anchors(data, window, common)
        starts, window_counts = _find_anchor_runs(anchors, offsets, window)
        buffer = data.tobytes()
        sizes = window_counts + window - 1
        segments = [
            buffer[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        # If two windows in a segment are identical, the bytes shared by all its windows must recur.
        is_periodic = [
            segment.find(segment[-window:window], len(segment) - window + 1) >= 0
            for segment in segments
        ]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        keys = batch.drop_columns("text").take(row_indices)
        yield pa.record_batch(
            {
                **dict(zip(keys.schema.names, keys.columns)),
                "anchor": anchors[starts].view(np.int64),
                "content": hash_contents(segments),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "periodic": np.array(is_periodic, bool),
            }
        )


def _hash_ngrams(data: np.ndarray) -> np.ndarray:
    """Return a 63-bit hash of the n-gram at each position."""
    if len(data) < NGRAM_BYTES:
        return np.empty(0, np.uint64)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _MULTIPLIERS[0]
    for width, multiplier in zip((8, 16), _MULTIPLIERS[1:]):
        head = hashes[:-width]
        hashes = ((head ^ (head >> np.uint64(32))) + hashes[width:]) * multiplier
    return hashes >> np.uint64(1)


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.int64) >> 32) & (_COMMON_NGRAM_SLOTS - 1)


def _compute_window_anchors(
    data: np.ndarray, window: int, common: np.ndarray
) -> np.ndarray:
    min_hashes = _hash_ngrams(data)
    min_hashes[common[_hash_to_slots(min_hashes)]] |= np.uint64(2**63)
    ngrams_per_window = window - NGRAM_BYTES + 1
    num_covered = 1
    while step := min(num_covered, ngrams_per_window - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    return min_hashes


def _find_anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's start and window count. Segments never cross text boundaries."""
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.unique(np.concatenate([anchor_changes, offsets, stops]))
    in_bounds = (
        boundaries[:-1] < stops[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    counts = np.diff(boundaries)[in_bounds]
    # One n-gram appears in at most this many windows, so only periodic text has longer runs.
    max_windows = window - NGRAM_BYTES + 1
    split_offsets = sizes_to_offsets(-(-counts // max_windows))
    run_ids = offsets_to_parent_indices(split_offsets)
    window_offsets = places(split_offsets) * max_windows
    return starts[run_ids] + window_offsets, np.minimum(
        counts[run_ids] - window_offsets, max_windows
    )
