"""Hashed word and character n-gram features for linear text models.

Each n-gram count is normalised by the text's total for that order, so features are comparable across
text lengths. Ratios from :mod:`crashlens.llm.text_measures` capture repetition, which n-grams miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashlens.llm.arrays import (
    flatten_strings,
    sizes_to_offsets,
    segmented_lag,
    segmented_sum,
    split_words,
)
from crashlens.llm.text_measures import compute_text_metrics

MAX_CHAR_NGRAM = 3
MAX_WORD_NGRAM = 2

HASH_BITS = 18
_RATIO_SLOTS = 2**HASH_BITS + np.arange(5)
FEATURE_COUNT = 2**HASH_BITS + len(_RATIO_SLOTS)

# Relative frequencies are small, so scale them up. Smoothing dampens them in very short texts.
_FREQUENCY_SCALE = 5.0
_FREQUENCY_SMOOTHING = 10

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Feature indices and values for one text.
SparseRow = tuple[np.ndarray, np.ndarray]


class TextFeatures:
    """Features for a batch of non-null texts, computed independently for each text."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = split_words(texts)
        self._word_hashes = self._words.hashes().astype(np.uint32)
        self.measures = compute_text_metrics(texts, self._words)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's dot product with ``weights`` without building its feature vector."""
        total = (self._ratios() * weights[_RATIO_SLOTS]).sum(axis=1)
        for indices, offsets in self._grams():
            total += segmented_sum(
                weights.take(indices), offsets, np.float64
            ) * _compute_ngram_weights(offsets)
        return total

    def rows(self) -> list[SparseRow]:
        """Return one sparse feature vector per text, for training."""
        parts = [[(_RATIO_SLOTS, ratios)] for ratios in self._ratios()]
        for indices, offsets in self._grams():
            for row_parts, start, stop, weight in zip(
                parts, offsets, offsets[1:], _compute_ngram_weights(offsets)
            ):
                unique_indices, counts = np.unique(
                    indices[start:stop], return_counts=True
                )
                row_parts.append((unique_indices, counts * weight))
        return [
            (
                np.concatenate(indices).astype(np.int32),
                np.concatenate(values).astype(np.float32),
            )
            for indices, values in (zip(*row_parts) for row_parts in parts)
        ]

    def _grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per order, yield the feature index of the n-gram ending at each position, and text offsets."""
        decoded = flatten_strings(self._texts)[0].tobytes().decode()
        characters = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
        character_offsets = sizes_to_offsets(pc.utf8_length(self._texts).to_numpy())
        for tokens, offsets, max_order in (
            (characters, character_offsets, MAX_CHAR_NGRAM),
            (self._word_hashes, self._words.offsets, MAX_WORD_NGRAM),
        ):
            hashes = np.zeros_like(tokens)
            for _ in range(max_order):
                hashes = (segmented_lag(hashes, offsets) + tokens) * _HASH_MULTIPLIER
                yield hashes >> np.uint32(32 - HASH_BITS), offsets

    def _ratios(self) -> np.ndarray:
        metrics = self.measures
        offsets = self._words.offsets
        word_counts = metrics["n_words"] + 1
        consecutive_repeats = segmented_sum(
            self._word_hashes == segmented_lag(self._word_hashes, offsets), offsets
        )
        return np.column_stack(
            [
                metrics["n_repeat_words"] / word_counts,
                consecutive_repeats / word_counts,
                metrics["n_symbols"] / (metrics["word_chars"] + 1),
                metrics["n_dup_lines"] / word_counts,
                1 / word_counts,
            ]
        )


def _compute_ngram_weights(offsets: np.ndarray) -> np.ndarray:
    return _FREQUENCY_SCALE / (np.diff(offsets) + _FREQUENCY_SMOOTHING)
