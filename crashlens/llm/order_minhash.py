"""Order MinHash text sketches and the sequence alignment they approximate.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). The k-mers are shingles of lower-cased words. The similarity of two texts is ``m / (a + b -
m)``, where ``a`` and ``b`` are their shingle counts and ``m`` is the number of aligned matches. This
equals their Jaccard similarity if the shared shingles are in the same order, and is lower otherwise.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashlens.llm.arrays import segmented_lag, splitmix64, split_words

# Maximum rank values per batch. Very long texts are ranked a few permutations at a time.
_RANK_BATCH_SIZE = 2**21
_MIN_BAND_WIDTH = 32

# Cost of visiting one match and overhead per band row, both in units of dense DP cells.
_MATCH_COST = 64
_ROW_COST = 512


@dataclass(frozen=True)
class SketchSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A sketch has ``signature_count`` signatures of ``samples`` shingles each. ``miss_rate`` is the
    approximate false negative rate for pairs whose similarity is exactly ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 3
    signature_count: int = 40
    miss_rate: float = 1e-4

    def sure_agreements(self) -> int:
        """Return the minimum signatures near duplicates share, at confidence ``1 - miss_rate``."""
        collision_prob = self.threshold**self.samples
        count = self.signature_count
        binomial_pmf = (
            math.comb(count, n)
            * collision_prob**n
            * (1 - collision_prob) ** (count - n)
            for n in range(count)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)))

    def match_share(self) -> float:
        """Return the required matches as a fraction of a pair's combined shingle count."""
        return self.threshold / (1 + self.threshold) - 1e-12


def compute_shingle_sequences(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in order. Too-short or empty texts yield one shingle."""
    words = split_words(pc.utf8_lower(texts))
    rolling_hashes = word_hashes = words.hashes()
    for _ in range(shingle_words - 1):
        rolling_hashes = (
            splitmix64(segmented_lag(rolling_hashes, words.offsets)) + word_hashes
        )
    return [
        (
            rolling_hashes[min(start + shingle_words, stop) - 1 : stop]
            if stop > start
            else np.zeros(1, np.uint64)
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return splitmix64(shingles + occurrence_indices)


def sketches(sequences: list[np.ndarray], settings: SketchSettings) -> np.ndarray:
    """Return a signature row per text, hashing each permutation's bottom-k shingles in text order."""
    multipliers = splitmix64(np.arange(settings.signature_count)) | np.uint64(1)
    sampled_shingles = np.zeros(
        (len(sequences), settings.signature_count, settings.samples), np.uint64
    )
    for row, shingles in enumerate(sequences):
        labelled = label_occurrences(shingles)
        num_samples = min(settings.samples, len(labelled))
        step = max(1, _RANK_BATCH_SIZE // len(labelled))
        for start in range(0, settings.signature_count, step):
            ranks = multipliers[start : start + step, None] * labelled
            sampled_shingles[row, start : start + step, :num_samples] = labelled[
                _bottom_k_indices(ranks, num_samples)
            ]
    signatures = multipliers
    for sample_index in range(settings.samples):
        signatures = splitmix64(signatures + sampled_shingles[:, :, sample_index])
    return signatures.view(np.int64)


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_matches: int
) -> bool:
    """Return whether two sequences have a common subsequence of ``min_matches`` elements.

    Such an alignment skips so few elements that it stays in a band around the diagonal. Narrow
    bands are tried first, as they usually suffice for near duplicates.
    """
    first, second = first[_isin(first, second)], second[_isin(second, first)]
    if min(len(first), len(second)) < min_matches:
        return False
    for _ in range(2):
        min_length = min(len(first), len(second))
        prefix_length = int(
            np.argmin(np.append(first[:min_length] == second[:min_length], False))
        )
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
        min_matches = min_matches - prefix_length
    if min_matches <= 0:
        return True
    lower_width = len(first) - min_matches
    upper_width = len(second) - min_matches
    band_width = _MIN_BAND_WIDTH
    while (
        _banded_lcs_length(
            first, second, min(band_width, lower_width), min(band_width, upper_width)
        )
        < min_matches
    ):
        if band_width >= max(lower_width, upper_width):
            return False
        band_width *= 8
    return True


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of each row's ``k`` smallest values. Overwrites those values."""
    rows = np.arange(len(ranks))
    indices = np.empty((len(ranks), k), np.int64)
    for i in range(k):
        indices[:, i] = min_indices = ranks.argmin(axis=1)
        ranks[rows, min_indices] = 2**64 - 1
    indices.sort()
    return indices


def _isin(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup_values)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _banded_lcs_length(
    first: np.ndarray, second: np.ndarray, lower_width: int, upper_width: int
) -> int:
    """Return the LCS length when index i may only match i - lower_width to i + upper_width.

    Shingles rarely repeat, so only the band's matching cells are visited, and a wide band costs no
    more than a narrow one; see Hunt and Szymanski, "A Fast Algorithm for Computing Longest Common
    Subsequences" (1977). When many cells match, dense dynamic programming is cheaper and is used
    instead.
    """
    stride = len(second) + 1
    codes = np.unique(np.concatenate([first, second]), return_inverse=True)[1] * stride
    keys = np.sort(codes[len(first) :] + np.arange(len(second)))
    band_bounds = np.clip(
        np.arange(len(first)) + [[-lower_width], [upper_width + 1]], 0, len(second)
    )
    starts, stops = np.searchsorted(keys, codes[: len(first)] + band_bounds)
    if _MATCH_COST * np.sum(stops - starts) > len(first) * (
        _ROW_COST + lower_width + upper_width
    ):
        return _dense_banded_lcs_length(first, second, lower_width, upper_width)
    match_positions = (keys % stride).tolist()
    # For each subsequence length, the smallest index in ``second`` at which it can end.
    tails: list[int] = []
    for start, stop in zip(starts.tolist(), stops.tolist()):
        for position in reversed(match_positions[start:stop]):
            length = bisect_left(tails, position)
            tails[length : length + 1] = [position]
    return len(tails)


def _dense_banded_lcs_length(
    first: np.ndarray, second: np.ndarray, lower_width: int, upper_width: int
) -> int:
    lcs_lengths = np.zeros(len(second) + 1, np.int32)
    for i, element in enumerate(first[: len(second) + lower_width]):
        start = max(0, i - lower_width)
        stop = min(len(second), i + upper_width + 1)
        row = lcs_lengths[start + 1 : stop + 1]
        diagonal = lcs_lengths[start:stop] + (second[start:stop] == element)
        np.maximum.accumulate(np.maximum(row, diagonal), out=row)
    return int(lcs_lengths.max())
