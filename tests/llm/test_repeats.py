"""Test repeated-passage removal and suffix arrays against brute-force references."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.llm import queries
from crashlens.llm.corpus import read_corpus_table
from crashlens.llm.repeats import (
    RepeatSettings,
    remove_repeats,
    find_repeat_groups,
    with_deduplicated_text,
)
from crashlens.llm.suffix_arrays import (
    build_enhanced_suffix_arrays,
    find_maximal_repeats,
    build_token_suffix_array,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, make_prose
from tests.support import to_multiset, collect_tuples


def removed_by_brute_force(rows, min_length):
    """Yield each document's ID, size in bytes, removed spans and retained bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[pos : pos + min_length])
        for t in texts
        for pos in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        covered = np.zeros(len(text), bool)
        for pos in range(len(text) - min_length + 1):
            if window_counts[hash(text[pos : pos + min_length])] > 1:
                covered[pos : pos + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(covered, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~covered].tobytes()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


def make_overlapping_documents():
    rng = random.Random(3)
    passage = make_prose("passage", 60)
    base = make_prose("base", 300)
    letters = "".join(rng.choices("abcdefgh", k=200))
    texts = [
        *(f"{make_prose(n, 40)} {passage} {make_prose(-n - 1, 40)}" for n in range(12)),
        *(replace_words(base, rng.randrange(300)) for _ in range(8)),
        *("".join(rng.choices(["ab" * 40, "ab" * 9, "c"], k=25)) for _ in range(6)),
        f"x{letters}x",
        f"y{letters}y",
        f"x{letters[::-1][:199]}x",
        f"y{letters[::-1][:199]}y",
        f"{make_prose('inner', 50)} 1 {make_prose('inner', 50)}",
        "q" * 200,
        "r" * 201,
        "é" * 3000,
        make_prose("halves", 50)[:150],
        make_prose("halves", 50)[150:],
        make_prose("halves", 50),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "chosen",
    [RepeatSettings(), RepeatSettings(min_length=40, max_segments_per_anchor=2)],
)
def test_removes_exactly_the_repeated_bytes(spark, chosen):
    rows = make_overlapping_documents()
    result_rows = remove_repeats(documents(spark, rows), chosen).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    ]
    assert to_multiset(actual) == to_multiset(
        list(removed_by_brute_force(rows, chosen.min_length))
    )


def test_removes_all_shared_passages_from_long_near_duplicates(spark):
    long_text = make_prose("long", 120_000)
    rows = [(1, long_text), (2, replace_words(long_text, *range(0, 120_000, 60)))]
    result_rows = remove_repeats(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    ]
    assert to_multiset(actual) == to_multiset(list(removed_by_brute_force(rows, 200)))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        [
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
            for doc_id, size, spans, retained_bytes in removed_by_brute_force(rows, 200)
        ]
    )


def test_repeat_groups_list_all_occurrences_and_cover_removed_spans(spark):
    rows = make_overlapping_documents()[:20]
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(set)
    covered = defaultdict(set)
    for group_id, doc_id, start, length in find_repeat_groups(
        documents(spark, rows)
    ).collect():
        groups[group_id].add((doc_id, texts[doc_id][start : start + length]))
        covered[doc_id].update(range(start, start + length))
    for members in groups.values():
        (passage,) = {substring for _, substring in members}
        matching_doc_ids = {doc_id for doc_id, text in texts.items() if passage in text}
        assert (
            len(matching_doc_ids) > 1
            and {doc_id for doc_id, _ in members} == matching_doc_ids
        )
    for doc_id, _, spans, _ in removed_by_brute_force(rows, 200):
        assert covered[doc_id] == {pos for span in spans for pos in range(*span)}


def test_deduplication_preserves_schema_and_character_boundaries(spark):
    passage = make_prose("passage", 60)
    rows = [(1, f"one {passage}é two"), (2, f"1:{passage}è 2"), (3, None), (4, "x")]
    docs_df = documents(spark, rows)
    deduplicated_df = with_deduplicated_text(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "one  two"), (2, "1: 2"), (3, None), (4, "x")]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_rejects_min_length_below_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 32 bytes"):
        remove_repeats(documents(spark, []), RepeatSettings(min_length=8))


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=3, max_size=14), min_size=1, max_size=4))
def test_interval_scan_finds_exactly_the_maximal_repeats(texts):
    strings = [text.encode() for text in texts]
    occurrences = defaultdict(set)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for stop in range(start + 3, len(string) + 1):
                occurrences[string[start:stop]].add((index, start))

    def get_adjacent_symbols(positions, shift):
        return {
            strings[n][pos + shift] if 0 <= pos + shift < len(strings[n]) else (n, pos)
            for n, pos in positions
        }

    expected = {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len(get_adjacent_symbols(positions, -1)) > 1
        and len(get_adjacent_symbols(positions, len(repeat))) > 1
    }
    actual = {
        strings[array.string[start]][array.offset[start] :][:length]: set(
            zip(array.string[start:stop].tolist(), array.offset[start:stop].tolist())
        )
        for array in build_enhanced_suffix_arrays(strings, 3)
        for length, start, stop in find_maximal_repeats(array, 3)
    }
    assert actual == expected


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9))
def test_token_suffixes_are_sorted_to_the_given_depth(tokens, depth):
    order, intervals = build_token_suffix_array(np.array(tokens, np.int32), depth)
    prefixes = [tokens[pos : pos + depth] for pos in order]
    assert prefixes == sorted(tokens[pos : pos + depth] for pos in range(len(tokens)))
    assert intervals.tolist() == [
        n for n, (_, run) in enumerate(groupby(prefixes)) for _ in run
    ]
