"""Test near-duplicate clusters against all-pairs alignment and sketch collision rates against theory."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from crashlens.llm.order_minhash import (
    SketchSettings,
    has_common_subsequence,
    compute_shingle_sequences,
    sketches,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_prose,
    split,
)
from tests.support import to_multiset


def common_subsequence(first, second):
    second, lcs_lengths = np.array(second), np.zeros(len(second) + 1, int)
    for element in first:
        lcs_lengths[1:] = np.maximum.accumulate(
            np.maximum(lcs_lengths[1:], lcs_lengths[:-1] + (second == element))
        )
    return lcs_lengths[-1]


def classes_by_brute_force(rows):
    sequences = []
    for _, text in rows:
        words = split((text or "").lower())
        sequences.append(
            [
                hash(tuple(words[start : start + 5]))
                for start in range(max(len(words) - 4, 1))
            ]
        )
    shingle_counts = [Counter(sequence) for sequence in sequences]
    cluster_ids = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        total_length = len(sequences[a]) + len(sequences[b])
        if (
            9 * min(len(sequences[a]), len(sequences[b])) >= 4 * total_length
            and 9 * (shingle_counts[a] & shingle_counts[b]).total() >= 4 * total_length
            and 9 * common_subsequence(sequences[a], sequences[b]) >= 4 * total_length
        ):
            cluster_ids = [
                cluster_ids[a] if cluster_id == cluster_ids[b] else cluster_id
                for cluster_id in cluster_ids
            ]
    for (doc_id, _), cluster_id in zip(rows, cluster_ids):
        member_ids = [
            row[0]
            for row, other_cluster_id in zip(rows, cluster_ids)
            if other_cluster_id == cluster_id
        ]
        yield doc_id, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


def test_clusters_match_all_pairs_alignment(spark):
    base_text = make_prose("base", 150)
    chain_text = make_prose("chain", 200)
    passage = make_prose("passage", 100)
    halves = make_prose("first half", 100), make_prose("second half", 100)
    texts = [
        *(make_prose(seed) for seed in range(10)),
        *[base_text] * 30,
        base_text.upper().replace(" ", " \n"),
        *(replace_words(base_text, 10 + n, 80 + n) for n in range(25)),
        *(
            replace_words(chain_text, *range(5, 5 + 21 * steps, 7))
            for steps in range(9)
        ),
        *(f"{passage} {make_prose(100 + n, 6 + n)}" for n in range(25)),
        " ".join(halves),
        " ".join(reversed(halves)),
        "ab cd " * 100,
        "ab cd " * 95,
        "ab cd " * 50,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = cluster_near_duplicates(documents(spark, rows))
    assert to_multiset(actual) == to_multiset(list(classes_by_brute_force(rows)))


def test_finds_near_duplicates_that_do_not_match_bucket_pivot(spark):
    passage = make_prose("passage", 1000)
    rows = [
        (
            2 * pair + variant,
            replace_words(f"{passage} {make_prose(pair, 30)}", 1000 + variant),
        )
        for pair in range(6)
        for variant in range(2)
    ]
    single_bucket_settings = SketchSettings(
        threshold=0.97, samples=1, signature_count=1
    )
    actual = cluster_near_duplicates(documents(spark, rows), single_bucket_settings)
    assert to_multiset(actual) == to_multiset(
        [(doc_id, doc_id // 2 * 2, 2) for doc_id in range(12)]
    )


def test_dedup_keeps_one_unmodified_row_per_cluster(spark):
    base_text = make_prose("base")
    docs = documents(
        spark,
        [
            (None, base_text),
            (5, base_text),
            (3, replace_words(base_text, 7)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = deduplicated_df.drop("tags").collect()
    assert set(rows) <= set(docs.drop("tags").collect())
    expected = [3, 9001, 9004, 9005, 9006, 9007, 9007, None, 9008]
    assert Counter(row.doc_id for row in rows) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_collide_at_expected_rate_and_are_order_sensitive():
    parts = [make_prose(seed, 300) for seed in range(3)]
    text = " ".join(parts)
    texts = [text, replace_words(text, *range(20, 900, 45)), " ".join(reversed(parts))]
    sketch_settings = SketchSettings(signature_count=3000)
    original, edited, reordered = sketches(
        compute_shingle_sequences(pa.array(texts), 5), sketch_settings
    )
    assert np.mean(original == edited) == pytest.approx(0.8**3, abs=0.04)
    assert np.mean(original == reordered) < 0.15


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=40)] * 2)
def test_banded_alignment_matches_full_alignment(first, second):
    lcs_length = common_subsequence(first, second)
    assert has_common_subsequence(np.array(first), np.array(second), lcs_length)
    assert not has_common_subsequence(np.array(first), np.array(second), lcs_length + 1)


def test_alignment_band_widens_for_large_shifts():
    sequence = np.arange(3000)
    assert has_common_subsequence(sequence, np.roll(sequence, 400), 2600)
    assert not has_common_subsequence(sequence, np.roll(sequence, 400), 2601)


@pytest.mark.parametrize("alphabet", [2, 3, 40, 1000])
def test_alignment_is_exact_for_sparse_and_dense_matches(alphabet):
    rng = np.random.default_rng(alphabet)
    first, second = (
        rng.integers(alphabet, size=size, dtype=np.uint64) for size in (300, 380)
    )
    row = [0] * (len(second) + 1)
    for element in first:
        previous_row = row.copy()
        for i, other in enumerate(second):
            row[i + 1] = (
                previous_row[i] + 1
                if element == other
                else max(previous_row[i + 1], row[i])
            )
    assert has_common_subsequence(
        first, second, row[-1]
    ) and not has_common_subsequence(first, second, row[-1] + 1)


def test_aligns_long_sequence_with_rotated_copy():
    sequence = np.arange(200_000, dtype=np.uint64)
    rotated = np.roll(sequence, 15_000)
    assert has_common_subsequence(
        sequence, rotated, 185_000
    ) and not has_common_subsequence(sequence, rotated, 185_001)
