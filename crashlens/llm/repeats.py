"""Exact substring deduplication using enhanced suffix arrays.

Suffixes are partitioned by anchor (see :mod:`crashlens.llm.segments`), which co-locates all those
sharing their first ``min_length`` bytes, regardless of document. Identical segments are
deduplicated before their bytes are shuffled, and segments with a unique anchor are skipped.
Each task sorts its suffixes and scans the longest common prefix (LCP) intervals for maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.arrays import sizes_to_offsets
from crashlens.llm.corpus import ROW_KEY_COLUMNS, once, row_key, text_or_empty
from crashlens.llm.segments import (
    NGRAM_BYTES,
    find_common_ngrams,
    hash_contents,
    cut_segments,
)
from crashlens.llm.suffix_arrays import (
    build_enhanced_suffix_arrays,
    find_maximal_repeats,
)
from crashlens.operators.joins import lookup_join
from crashlens.sources.workspace import materialize, scratch_tables

# Composite key for identical segments. The two hashes provide about 120 bits combined.
_SEGMENT_KEY = ["anchor", "content"]
_SEGMENT_SCHEMA = (
    "row_id bigint, row_hash bigint, "
    "anchor bigint, content bigint, start int, size int, periodic boolean"
)
_MATCH_COLUMNS = [*_SEGMENT_KEY, "repeat", "offset", "length"]

# A task buffers complete anchor groups until it has this many segments, then sorts them together.
_SEGMENTS_PER_ARRAY = 300

# Sample used to avoid anchoring on boilerplate. It affects partition skew, not the result.
_SAMPLE_SIZE = 1000
_MAX_SAMPLED_TEXT_LENGTH = 8000

# Takes segments and a minimum length; yields segment indices, repeat hashes, offsets and lengths.
_RepeatFinder = Callable[[list[bytes], int], Iterator[tuple[np.ndarray, ...]]]


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length in bytes, and maximum size of an anchor group sorted by one task.

    An anchor with more distinct segments is treated as skewed and repartitioned by byte window,
    which finds the same repeated bytes.
    """

    min_length: int = 200
    max_segments_per_anchor: int = 50_000


def find_repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each maximal repeat occurrence as ``group_id``, ``doc_id``, ``start`` and ``length``.

    Positions are in UTF-8 bytes. Repeats are maximal within their segments, which are shorter than
    twice ``min_length`` bytes; a longer passage appears as a chain of overlapping groups. Edge
    cases are handled as in :func:`remove_repeats`.
    """
    matches = _locate_repeats(
        docs, settings, _find_all_occurrences, lambda occurrences: occurrences
    )
    doc_ids = docs.select(*row_key(), "doc_id").distinct()
    group_id = F.format_string("%016x%016x", "anchor", "repeat").alias("group_id")
    return lookup_join(matches, doc_ids, ROW_KEY_COLUMNS).select(
        group_id, "doc_id", "start", "length"
    )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a repeated passage of at least ``min_length`` bytes.

    Returns each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start`` inclusive, ``stop``
    exclusive) and ``kept`` bytes. All occurrences are removed, including overlapping ones and those
    within a single text. Passages never cross document boundaries. Texts may have any length, and
    null is treated as empty. Duplicate rows count as repeats of each other, rows with null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    text = F.col("row.text")
    return _with_spans(docs.select("doc_id", text_or_empty()), settings).select(
        "row.doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        "spans",
        F.array_join(_slice_outside_spans(text), "").cast("binary").alias("kept"),
    )


def with_deduplicated_text(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats`, preserving all rows and columns.

    Partially removed multi-byte characters are dropped entirely. Null text stays null.
    """
    text = F.col("row.text")
    fragments = F.transform(
        _slice_outside_spans(text),
        lambda fragment: F.coalesce(
            F.try_validate_utf8(fragment),
            F.btrim(F.make_valid_utf8(fragment), F.lit("\ufffd")),
        ),
    )
    cleaned_text = F.when(F.size("spans") > 0, F.array_join(fragments, "")).otherwise(
        text
    )
    row = F.col("row").withField("text", cleaned_text)
    return _with_spans(docs, settings).select(row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    spans = _locate_repeats(docs, settings, _find_covered_spans, _merge_spans)
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    # Use a shuffle hash join to avoid sorting the texts.
    joined = keyed_docs.join(spans.hint("shuffle_hash"), ROW_KEY_COLUMNS, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _slice_outside_spans(text: Column) -> Column:
    """Return the text fragments outside ``spans``. Boundaries may split multi-byte characters."""
    span_starts = F.array_append("spans.start", F.octet_length(text))

    def slice_fragments(data: Column) -> Column:
        def slice_fragment(span_start: Column, index: Column) -> Column:
            prev_stop = F.zeroifnull(F.get("spans", index - 1)["stop"])
            return F.substring(data, prev_stop + 1, span_start - prev_stop).cast(
                "string"
            )

        return F.transform(span_starts, slice_fragment)

    return once(text.cast("binary"), slice_fragments)


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into sorted byte spans for each row key."""
    stop = F.col("start") + F.col("length")
    window_spec = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start")
    prev_max_stop = F.max(stop).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*ROW_KEY_COLUMNS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max(stop).alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _locate_repeats(
    docs: DataFrame,
    settings: RepeatSettings,
    report: _RepeatFinder,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``report`` on distinct segments, join the matches to all duplicates, and summarize."""
    if settings.min_length < NGRAM_BYTES:
        raise ValueError(f"Passages must have at least {NGRAM_BYTES} bytes")
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("text"))
    segment_texts = partial(
        cut_segments, window=settings.min_length, common=_sample_common_ngrams(texts)
    )
    with scratch_tables(docs.sparkSession, "repeats") as store:
        segments = store(texts.mapInArrow(segment_texts, _SEGMENT_SCHEMA))
        needs_scan = (F.min("content") < F.max("content")) | F.bool_or("periodic")
        candidate_anchors = (
            segments.groupBy("anchor")
            .agg(F.count("*").alias("count"), needs_scan.alias("mixed"))
            .filter((F.col("count") > 1) | F.col("mixed"))
        )
        candidates = store(
            lookup_join(segments, candidate_anchors.drop("count"), ["anchor"])
        )
        distinct_segments = store(
            candidates.groupBy(*_SEGMENT_KEY, "size", "mixed").agg(
                F.count("*").alias("copies"),
                F.min(F.struct(*ROW_KEY_COLUMNS, "start")).alias("first"),
            )
        )
        full_matches = distinct_segments.filter(F.col("copies") > 1).select(
            *_SEGMENT_KEY, "content", F.lit(0), "size"
        )
        segments_with_bytes = store(
            _with_segment_bytes(distinct_segments.filter("mixed"), texts, settings)
        )
        partial_matches = _find_segment_repeats(segments_with_bytes, settings, report)
        occurrences = candidates.join(
            store(partial_matches.union(full_matches).distinct()), _SEGMENT_KEY
        ).select(
            *ROW_KEY_COLUMNS,
            "anchor",
            "repeat",
            (F.col("start") + F.col("offset")).alias("start"),
            "length",
        )
        return materialize(store(summarize(occurrences)))


def _sample_common_ngrams(texts: DataFrame) -> np.ndarray:
    fraction = min(1.0, _SAMPLE_SIZE / max(texts.count(), 1))
    sample = texts.select("text").sample(fraction, seed=0)
    short_texts = sample.filter(F.length("text") <= _MAX_SAMPLED_TEXT_LENGTH).limit(
        2 * _SAMPLE_SIZE
    )
    return find_common_ngrams(short_texts.toArrow()["text"].to_pylist())


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Look up the ``bytes`` of each distinct segment and flag skewed anchors as ``crowded``."""
    is_skewed = F.count("*") > settings.max_segments_per_anchor
    anchors = segments.groupBy("anchor").agg(is_skewed.alias("crowded"))
    segments_by_row = (
        lookup_join(segments, anchors, ["anchor"])
        .select("first.*", *_SEGMENT_KEY, "size", "crowded")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct(*_SEGMENT_KEY, "crowded", "start", "size")).alias(
                "wanted"
            )
        )
    )

    def extract_segments(data: Column) -> Column:
        def add_bytes(segment: Column) -> Column:
            return segment.withField(
                "bytes", F.substring(data, segment["start"] + 1, segment["size"])
            )

        return F.transform("wanted", add_bytes)

    return (
        texts.join(segments_by_row.hint("shuffle_hash"), ROW_KEY_COLUMNS)
        .select(
            *ROW_KEY_COLUMNS, once(F.col("text"), extract_segments).alias("segments")
        )
        .dropDuplicates(ROW_KEY_COLUMNS)
        .select(F.inline("segments"))
    )


def _find_segment_repeats(
    segments: DataFrame, settings: RepeatSettings, report: _RepeatFinder
) -> DataFrame:
    """Find repeats in distinct segments by suffix array, or by byte window for skewed anchors."""
    min_length = settings.min_length
    suffix_matches = (
        segments.filter(~F.col("crowded"))
        .select(*_SEGMENT_KEY, "bytes")
        .repartition("anchor")
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInArrow(
            partial(_scan_segments, min_length=min_length, report=report),
            "anchor bigint, content bigint, repeat bigint, offset int, length int",
        )
    )
    windows = (
        segments.filter("crowded")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("size") - min_length))
        )
        .withColumn("bytes", F.substring("bytes", F.col("offset") + 1, min_length))
    )
    duplicate_windows = windows.groupBy("bytes").count().filter(F.col("count") > 1)
    window_matches = lookup_join(windows, duplicate_windows, ["bytes"])
    return suffix_matches.union(
        window_matches.select(
            *_SEGMENT_KEY, F.xxhash64("bytes"), "offset", F.lit(min_length)
        )
    )


def _scan_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, report: _RepeatFinder
) -> Iterator[pa.RecordBatch]:
    for rows in _batch_by_anchor(batches):
        anchors, content_hashes, strings = zip(*rows)
        anchors = np.array(anchors)
        content_hashes = np.array(content_hashes)
        for segment_indices, repeat_hashes, offsets, lengths in report(
            strings, min_length
        ):
            columns = [
                anchors[segment_indices],
                content_hashes[segment_indices],
                repeat_hashes,
            ]
            yield pa.record_batch(
                [*columns, np.int32(offsets), np.int32(lengths)], _MATCH_COLUMNS
            )


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, int, bytes]]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer = []
    for _, segments in groupby(rows, itemgetter(0)):
        buffer += segments
        if len(buffer) >= _SEGMENTS_PER_ARRAY:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _find_all_occurrences(
    strings: list[bytes], min_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for array in build_enhanced_suffix_arrays(strings, min_length):
        if groups := list(find_maximal_repeats(array, min_length)):
            lengths, starts, stops = np.array(groups).T
            representatives = zip(array.string[starts], array.offset[starts], lengths)
            hashes = hash_contents(
                strings[i][offset : offset + size]
                for i, offset, size in representatives
            )
            members = np.concatenate(list(map(np.arange, starts, stops)))
            group_ids = np.repeat(np.arange(len(groups)), stops - starts)
            yield array.string[members], hashes[group_ids], array.offset[
                members
            ], lengths[group_ids]


def _find_covered_spans(
    strings: list[bytes], min_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each segment's merged repeat spans, which are far fewer than the individual repeats."""
    segment_offsets = sizes_to_offsets([len(string) + 1 for string in strings])
    repeat_ends = np.zeros(segment_offsets[-1], np.int64)
    for array in build_enhanced_suffix_arrays(strings, min_length):
        max_lengths = np.zeros(len(array.common), np.int64)
        # Nested intervals hold longer repeats and come first, so reverse to write them last.
        for length, start, stop in reversed(
            list(find_maximal_repeats(array, min_length))
        ):
            max_lengths[start:stop] = length
        positions = segment_offsets[array.string] + array.offset
        repeat_ends[positions] = positions + max_lengths
    is_covered = np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))
    starts, stops = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(segment_offsets, starts, "right") - 1
    yield segment_indices, np.zeros_like(starts), starts - segment_offsets[
        segment_indices
    ], stops - starts
