"""Text quality metrics based on exact counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashlens.llm.arrays import (
    TokenizedTexts,
    flatten_strings,
    offsets_to_parent_indices,
    segmented_sum,
    splitmix64,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_metrics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the ``METRICS`` for each text.

    In order, they count words, characters within words, ``SYMBOLS``, non-blank lines that duplicate
    an earlier line, and words covered by a three-word window that occurs more than once in the text.
    """
    data, offsets = flatten_strings(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    counts = (
        np.diff(words.offsets),
        segmented_sum(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        segmented_sum(is_symbol[data], offsets),
        _count_duplicate_lines(texts),
        segmented_sum(_repeated_window_mask(words), words.offsets),
    )
    return dict(zip(METRICS, counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    keys = np.sort((text_indices << 32) | line_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    text_indices = offsets_to_parent_indices(words.offsets)
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    window_hashes = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        window_hashes = splitmix64(window_hashes) + words.ids[starts + offset].astype(
            np.uint64
        )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
