"""In-memory suffix arrays, built by each task over a bounded subset of the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crashlens.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, places

# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"

# Target number of suffixes to materialize in memory at once.
_SUFFIXES_PER_PART = 30_000


class EnhancedSuffixArray(NamedTuple):
    """Sorted suffixes, each identified by a ``string`` index and an ``offset`` into that string.

    ``common`` is the length of the longest common prefix (LCP) with the previous suffix. ``left``
    is the byte preceding the suffix, or a unique negative sentinel at the start of a string.
    """

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    left: np.ndarray


def build_enhanced_suffix_arrays(
    strings: Sequence[bytes], min_length: int
) -> Iterator[EnhancedSuffixArray]:
    """Yield a suffix array over a batch of short strings, one partition at a time.

    Only suffixes of at least ``min_length`` bytes are included. Those that share their first
    ``min_length`` bytes are in the same partition.
    """
    sizes = np.array([len(string) for string in strings])
    width = int(sizes.max())
    padded = np.frombuffer(
        b"".join(string.ljust(2 * width, _PAD_BYTE) for string in strings), np.uint8
    )
    bounds = sizes_to_offsets(np.maximum(sizes - min_length + 1, 0))
    starts = offsets_to_parent_indices(bounds) * 2 * width + places(bounds)
    prefix_hashes = np.zeros(len(starts), np.int64)
    for step in range(min(4, min_length)):
        prefix_hashes = prefix_hashes * 257 + padded[starts + step]
    partition_ids = prefix_hashes % (len(starts) // _SUFFIXES_PER_PART + 1)
    starts_by_partition = starts[np.argsort(partition_ids, kind="stable")]
    for positions in filter(
        len, np.split(starts_by_partition, np.cumsum(np.bincount(partition_ids)))
    ):
        suffixes = sliding_window_view(padded, width)[positions]
        order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
        suffixes = suffixes[order]
        positions = positions[order]
        string_indices, offsets = np.divmod(positions, 2 * width)
        mismatches = np.ones((len(positions), width + 1), bool)
        np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[1:, :width])
        lengths = sizes[string_indices] - offsets
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
        )
        preceding_bytes = np.where(
            offsets > 0, padded[positions - 1], -1 - string_indices
        )
        yield EnhancedSuffixArray(string_indices, offsets, lcp, preceding_bytes)


def find_maximal_repeats(
    array: EnhancedSuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each maximal repeat's length and the suffix array range holding its occurrences.

    Traverses the LCP interval tree bottom-up with a stack; see Abouelhoda, Kurtz and Ohlebusch,
    "Replacing suffix trees with enhanced suffix arrays" (2004). Every interval is right-maximal,
    and is a maximal repeat if it is also left-diverse (its preceding bytes differ). Subtrees whose
    root is not left-diverse are skipped, since none of their intervals can be.
    """
    left_changes = np.cumsum(array.left != np.roll(array.left, 1))
    roots = np.append(np.flatnonzero(array.common < min_length), len(array.common))
    is_left_diverse = left_changes[roots[1:] - 1] > left_changes[roots[:-1]]
    for root_start, root_stop in zip(
        roots[:-1][is_left_diverse].tolist(), roots[1:][is_left_diverse]
    ):
        stack: list[tuple[int, int]] = []
        lcp_values = [*array.common[root_start + 1 : root_stop].tolist(), 0]
        for stop, lcp in enumerate(lcp_values, root_start + 1):
            start = stop - 1
            while stack and stack[-1][0] > lcp:
                length, start = stack.pop()
                if left_changes[stop - 1] > left_changes[start]:
                    yield length, start, stop
            if not stack or stack[-1][0] < lcp:
                stack.append((lcp, start))


def build_token_suffix_array(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a stream of small non-negative integers by their first ``depth`` tokens.

    Returns the suffix positions and their interval ids, where an interval is a run of suffixes
    sharing those tokens. Uses prefix doubling: each pass combines pairs of prefix ranks.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        order = np.argsort(keys)
        interval_ids = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
        prefix_length += step
        if prefix_length == depth:
            return order, interval_ids - 1
        ranks[order] = interval_ids
