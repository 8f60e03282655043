"""Boilerplate removal for a bounded number of pages from one site.

The pages are concatenated into one token stream. A suffix array gives each word a page frequency:
the highest number of distinct pages that share a shingle covering it. Text that is more frequent
than the page's article is treated as site template. Markup heuristics catch boilerplate that isn't
repeated, such as reader comments. Unique text inside the article element is kept unless its markup
flags it as boilerplate.

Larger sites are processed in shards, whose shingle counts sum to the site-wide counts. Given those
totals, each shard produces the same text as processing all pages together would.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crashlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    places,
    segmented_sum,
    splitmix64,
    split_words,
)
from crashlens.llm.html_blocks import PROSE_TAGS, Block
from crashlens.llm.suffix_arrays import build_token_suffix_array
from crashlens.llm.tallies import KeyCounts

# A block is template text if its page frequency is at least this multiple of the article body's.
TEMPLATE_FREQUENCY_RATIO = 1.5

# Articles can quote each other, so a shingle inside an article is template text only if it occurs
# on at least this fraction of the site's pages, and on enough pages to rule out coincidence.
SITE_WIDE_FRACTION = 0.75
SITE_WIDE_PAGES = 6

# Without article markup, use the headline's nearest ancestor that holds this fraction of the page's
# weighted word count. When starting from the dominant block, twice this fraction is required.
_ARTICLE_FRACTION = 0.25

# Multipliers for two independent polynomial hashes of a shingle: its bucket hash and its key.
_DRAW_FACTOR = np.uint64(0xD1342543DE82EF95)
_KEY_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)

# Bucket hash and key of the empty shingle. It occurs on every page, so its count is the page count.
_EMPTY_SHINGLE = np.zeros(1, np.uint64)


class _ScoredBlock(NamedTuple):
    """A block with per-word page frequencies (``spreads``) and their harmonic mean (``spread``)."""

    block: Block
    spreads: np.ndarray
    spread: float

    @property
    def own_words(self) -> float:
        """The word count, with each word weighted by its inverse page frequency."""
        return len(self.spreads) / self.spread


class _TokenStream:
    """The concatenated ``tokens`` of all page blocks, with shingle start positions in ``starts``.

    A shingle is ``min_run`` consecutive words within a block. Shorter blocks are padded so that
    each forms a single shingle.
    """

    def __init__(self, pages: Sequence[Sequence[str]], min_run: int):
        words = split_words(
            pa.array([text for page in pages for text in page], pa.large_string())
        )
        block_offsets = sizes_to_offsets(np.maximum(np.diff(words.offsets), min_run))
        block_ids = offsets_to_parent_indices(block_offsets)
        self.words, self.min_run = words, min_run
        self.positions = block_offsets[
            offsets_to_parent_indices(words.offsets)
        ] + places(words.offsets)
        self.tokens = np.zeros(block_offsets[-1], np.int32)
        self.tokens[self.positions] = words.ids + 1
        self.page = offsets_to_parent_indices(
            sizes_to_offsets([len(page) for page in pages])
        )[block_ids]
        self.is_start = (
            np.arange(block_offsets[-1]) + min_run <= block_offsets[block_ids + 1]
        )
        self.starts = np.flatnonzero(self.is_start)

    def run_hashes(self, multiplier: np.uint64) -> np.ndarray:
        """Hash the shingle at each position in ``starts``. Hashes are consistent across streams."""
        token_hashes = np.zeros(len(self.tokens) + self.min_run, np.uint64)
        token_hashes[self.positions] = self.words.hashes()
        hashes = np.zeros(len(self.tokens), np.uint64)
        for offset in range(self.min_run):
            hashes *= multiplier
            hashes += token_hashes[offset : offset + len(hashes)]
        return splitmix64(hashes[self.starts])


def extract_site_texts(
    pages: Sequence[Sequence[Block]], min_run: int, site_counts: KeyCounts | None = None
) -> list[str]:
    """Extract the main text of each page of a site. Pages with identical text are counted once.

    If ``pages`` is a subset of the site, ``site_counts`` holds the site-wide totals from
    :func:`count_shingles`. It may omit shingles that occur only in ``pages``.
    """
    page_texts = [tuple(block.text for block in page) for page in pages]
    distinct_pages = list(dict.fromkeys(page_texts))
    site_page_count = max(
        len(distinct_pages),
        0 if site_counts is None else site_counts.counts_of(_EMPTY_SHINGLE).item(),
    )
    word_freqs, offsets = compute_word_page_frequencies(
        distinct_pages, min_run, site_counts
    )
    block_scores = zip(
        (word_freqs[start:stop] for start, stop in pairwise(offsets.tolist())),
        (
            np.diff(offsets) / segmented_sum(1 / word_freqs, offsets, np.float64)
        ).tolist(),
    )
    scores_by_page = {
        texts: list(islice(block_scores, len(texts))) for texts in distinct_pages
    }
    return [
        _extract_page_text(
            [
                _ScoredBlock(block, *scores)
                for block, scores in zip(page, scores_by_page[texts])
            ],
            site_page_count,
        )
        for page, texts in zip(pages, page_texts)
    ]


def count_shingles(
    pages: Sequence[Sequence[str]], min_run: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket hash, key hash and page count of each distinct shingle in ``pages``."""
    stream = _TokenStream(pages, min_run)
    keys, shingle_ids = np.unique(stream.run_hashes(_KEY_FACTOR), return_inverse=True)
    bucket_hashes = np.zeros_like(keys)
    bucket_hashes[shingle_ids] = stream.run_hashes(_DRAW_FACTOR)
    counts = _count_pages_per_shingle(
        shingle_ids, stream.page[stream.starts], len(pages)
    )
    return (
        np.append(_EMPTY_SHINGLE, bucket_hashes),
        np.append(_EMPTY_SHINGLE, keys),
        np.append(len(pages), counts),
    )


def compute_word_page_frequencies(
    pages: Sequence[Sequence[str]], min_run: int, site_counts: KeyCounts | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest page count of any shingle covering each word, and the block offsets."""
    stream = _TokenStream(pages, min_run)
    suffixes, intervals = build_token_suffix_array(stream.tokens, min_run)
    is_repeated = (np.bincount(intervals)[intervals] > 1) & stream.is_start[suffixes]
    suffixes = suffixes[is_repeated]
    intervals = intervals[is_repeated]
    shingle_freqs = np.ones(len(stream.tokens), np.int64)
    shingle_freqs[suffixes] = _count_pages_per_shingle(
        intervals, stream.page[suffixes], len(pages)
    )[intervals]
    if site_counts is not None:
        site_freqs = site_counts.counts_of(stream.run_hashes(_KEY_FACTOR))
        shingle_freqs[stream.starts] = np.maximum(
            shingle_freqs[stream.starts], site_freqs
        )

    word_freqs = shingle_freqs.copy()
    for offset in range(1, min_run):
        np.maximum(
            word_freqs[offset:], shingle_freqs[:-offset], out=word_freqs[offset:]
        )
    return word_freqs[stream.positions], stream.words.offsets


def _count_pages_per_shingle(
    shingle_ids: np.ndarray, page_ids: np.ndarray, page_count: int
) -> np.ndarray:
    """Count distinct pages per shingle, given the shingle id and page id of each occurrence."""
    pairs = np.sort(shingle_ids * page_count + page_ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // page_count)


def _extract_page_text(page: list[_ScoredBlock], site_page_count: int) -> str:
    content = [
        scored
        for scored in page
        if not scored.block.is_furniture and not _is_menu(scored.block)
    ]
    content = [scored for scored in content if scored.block.in_main] or content
    if not content:
        return ""
    root_id, headline = _find_article_element(content)
    article_blocks = [
        scored
        for scored in content
        if root_id in scored.block.containers or scored is headline
    ]
    body = _get_dominant_block(article_blocks)
    site_wide_threshold = max(
        SITE_WIDE_FRACTION * site_page_count, SITE_WIDE_PAGES, 2 * body.spread
    )
    text_parts = []
    for scored in article_blocks:
        block = scored.block
        matches_body_markup = (
            block.tag in PROSE_TAGS
            and set(block.classes) <= set(body.block.classes)
            and (root_id != 0 or block.containers == body.block.containers)
        )
        if (
            _is_template(scored, body)
            and not matches_body_markup
            and scored is not headline
        ):
            continue
        if scored.spread > 1 and scored.spreads.max() >= site_wide_threshold:
            text_parts += compress(
                block.text.split(" "), scored.spreads < site_wide_threshold
            )
        else:
            text_parts.append(block.text)
    return " ".join(text_parts)


def _is_menu(block: Block) -> bool:
    return block.is_links and (block.tag == "li" or block.tag not in PROSE_TAGS)


def _get_dominant_block(blocks: list[_ScoredBlock]) -> _ScoredBlock:
    return max(blocks, key=lambda scored: scored.own_words)


def _is_template(block: _ScoredBlock, body: _ScoredBlock) -> bool:
    return block.spread / body.spread >= TEMPLATE_FREQUENCY_RATIO


def _find_article_element(
    content: list[_ScoredBlock],
) -> tuple[int, _ScoredBlock | None]:
    """Return the id of the article's container element and the headline block, if any."""
    body = _get_dominant_block(content)
    headings = [
        scored
        for scored in content
        if scored.block.tag in ("h1", "h2")
        and (scored.block.article or not _is_template(scored, body))
    ]
    headings.sort(key=lambda scored: (scored.block.tag, not scored.block.article))
    headline = next(iter(headings), None)
    if headline and headline.block.tag == "h1" and headline.block.article:
        return headline.block.article, headline

    container_scores = Counter()
    for scored in content:
        if scored is not headline:
            container_scores.update(
                dict.fromkeys(scored.block.containers, scored.own_words)
            )
    article_ids = sorted({scored.block.article for scored in content} - {0})
    article_id = max(
        article_ids, key=lambda container_id: container_scores[container_id], default=0
    )
    if (
        article_id
        and container_scores[article_id] >= _ARTICLE_FRACTION * container_scores[0]
    ):
        return article_id, headline if headline and headline.block.tag == "h1" else None
    if headline and (headline.block.tag == "h1" or _precedes(headline, body, content)):
        ancestors, min_fraction = headline.block.containers, _ARTICLE_FRACTION
    else:
        # Treat a layout element that directly contains text as a paragraph, not the article root.
        depth = len(body.block.containers) - (body.block.tag not in PROSE_TAGS)
        ancestors, min_fraction, headline = (
            body.block.containers[:depth],
            2 * _ARTICLE_FRACTION,
            None,
        )
    candidates = [
        ancestor
        for ancestor in ancestors
        if container_scores[ancestor] >= min_fraction * container_scores[0]
    ]
    return max(candidates, default=0), headline


def _precedes(
    block: _ScoredBlock, other: _ScoredBlock, page: list[_ScoredBlock]
) -> bool:
    return (
        next(scored for scored in page if scored is block or scored is other) is block
    )
