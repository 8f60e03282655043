"""NumPy views of the Arrow batches of text that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working arrays are some tens of times the size of the text that they describe.
SLICE_BYTES = 2**19


class TokenizedTexts(NamedTuple):
    """The words of some texts. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``slice_bytes`` of text. No row is ever split."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
            cuts = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, stop - start)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets at which they begin and end."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
    words = pieces.flatten().filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """For each element, its position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segmented_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def segmented_lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The value before each one in its run; 0 before the first."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = 0
    return shifted


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values: the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    data, offsets = flatten_strings(strings)
    return splitmix64(
        segmented_sum(splitmix64(places(offsets) * 256 + data), offsets, np.uint64)
    )
