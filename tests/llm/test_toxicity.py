"""Test toxicity detection on unseen texts and maximal segment search against a reference."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm import queries
from crashlens.llm.corpus import read_labels
from crashlens.llm.scoring_segments import (
    NullScoreModel,
    find_maximal_segments,
    find_segments_above,
)
from crashlens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, make_prose, words

# Made-up words used as placeholders for insults.
INSULTS = ["blargh", "snarfle", "grobnik", "grobnar"]


def make_toxic_text(seed, word_count=80):
    tokens = words(seed, word_count)
    for step in (1, 2):
        tokens[step * word_count // 3] = INSULTS[(seed // 5 + step) % len(INSULTS)]
    return " ".join(tokens)


def reference_maximal_segments(scores, start, stop):
    """Find the shortest highest-scoring segment, then recurse to its left and right."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    best_span = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if (score := sum(scores[slice(*best_span)])) <= 0:
        return []
    left_segments = reference_maximal_segments(scores, start, best_span[0])
    return [
        *left_segments,
        (*best_span, score),
        *reference_maximal_segments(scores, best_span[1], stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_prose(n, 80) if n % 5 else make_toxic_text(n)) for n in range(1000)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(1000)] + [
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (n, make_prose(n, 80) if n % 5 else make_toxic_text(n))
        for n in range(1000, 1200)
    ]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    tokens = words("long", 30_000)
    tokens[100:103] = ["Blargh!", "the", "snarfle,"]
    tokens[-2:] = ["grobnik", "grobnoth"]
    (row,) = score_toxicity(documents(spark, [(1, " ".join(tokens))]), model).collect()
    assert row.score > 0.5 and len(row.passages) == 2
    for passage, (start, stop) in zip(row.passages, [(100, 103), (29_998, 30_000)]):
        assert start - 2 <= passage.start <= start and stop <= passage.stop <= stop + 2


def test_edge_case_rows_are_preserved_and_scored_non_toxic(spark, model):
    scores = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in scores)


def test_model_fitted_on_empty_input_detects_no_toxicity(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    assert score_toxicity(
        documents(spark, [(1, make_toxic_text(0))]), untrained_model
    ).first() == (1, 0, [])


def test_job_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(read_labels(spark, sample_dir, "toxic"), "doc_id").collect()
    assert np.mean([row.predicted == row.label for row in rows]) > 0.94


@given(st.lists(st.integers(-4, 4), max_size=16), st.integers(0, 5))
def test_maximal_segments_match_reference(scores, threshold):
    expected = reference_maximal_segments(scores, 0, len(scores))
    assert find_maximal_segments(scores) == expected
    assert find_segments_above(np.array(scores, float), threshold) == [
        s for s in expected if s[2] > threshold
    ]


def test_null_score_model_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 5000, 20_000)
    max_scores = (np.log(0.05 * (lengths + 1)) + rng.gumbel(size=len(lengths))) / 1.5
    null_model = NullScoreModel.fit(np.maximum(max_scores, 0), lengths)
    assert (null_model.decay, null_model.rate) == pytest.approx((1.5, 0.05), rel=0.1)
