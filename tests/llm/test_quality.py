"""Test the quality rules and positive-unlabelled classifier against brute force and held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.llm import queries
from crashlens.llm.corpus import read_labels
from crashlens.llm.linear_models import LinearModel
from crashlens.llm.positive_unlabelled import (
    fit_quality_classifier,
    risk_gradient,
    score_quality,
)
from crashlens.llm.quality_rules import apply_rules, fit_quality_model, filter_documents
from crashlens.llm.text_features import FEATURE_COUNT, TextFeatures
from crashlens.llm.training import Calibration, sample_labelled_texts, sigmoid
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    make_prose,
    split,
    words,
)
from tests.support import to_multiset

TEXT_LISTS = st.lists(
    st.text("ab é#|\n\t\r\x1c\xa0", max_size=30), min_size=1, max_size=5
)


def measures_by_brute_force(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_good(doc_id):
    return doc_id % 4 != 0


def make_mixed_quality_rows(doc_ids):
    """Build rows in which every fourth ID has synthetic junk text, detectable only by its n-grams."""
    corruptions = [str.upper, lambda word: f"{word}!!", lambda word: f"{word}-click"]
    return [
        (
            n,
            (
                make_prose(n, 60)
                if is_good(n)
                else " ".join(map(corruptions[n % 3], words(n, 60)))
            ),
        )
        for n in doc_ids
    ]


@settings(deadline=None)
@given(TEXT_LISTS)
def test_text_metrics_match_brute_force(texts):
    actual = zip(
        *TextFeatures(pa.array(["skipped", *texts]).slice(1)).measures.values()
    )
    assert list(actual) == list(map(measures_by_brute_force, texts))


@settings(deadline=None, max_examples=30)
@given(TEXT_LISTS)
def test_batch_scoring_matches_per_document_training_features(texts):
    weights = np.random.default_rng(0).normal(size=FEATURE_COUNT)
    per_doc_features = [TextFeatures(pa.array([text])).rows()[0] for text in texts]
    expected = [weights[indices] @ values for indices, values in per_doc_features]
    assert TextFeatures(pa.array(texts)).dot(weights) == pytest.approx(
        expected, abs=1e-4
    )


def test_heuristic_rules_handle_boundary_values_and_edge_cases(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        distinct_words,
        distinct_words[1:],
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    model = LinearModel(np.zeros(FEATURE_COUNT + 1))
    expected = []
    for doc_id, text in rows:
        counts = measures_by_brute_force(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed, 0.5))
    assert [row[7] for row in expected[:4]] == [True, False, True, False]
    assert to_multiset(apply_rules(docs, model)) == to_multiset(expected)
    filtered_df = filter_documents(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [row[:1] for row in expected if row[7]]
    )


def test_quality_model_classifies_held_out_texts(spark):
    labels_df = labels(
        spark, [*((n, int(is_good(n))) for n in range(300)), (9001, None), (None, 1)]
    )
    model = fit_quality_model(
        documents(spark, make_mixed_quality_rows(range(300)) + EDGE_CASE_ROWS),
        labels_df,
    )
    predictions = apply_rules(
        documents(spark, make_mixed_quality_rows(range(300, 400))), model
    ).collect()
    assert all(
        row.kept == is_good(row.doc_id) and not row.base_failed for row in predictions
    )


def test_classifier_estimates_prior_and_detects_junk_from_positive_labels_only(spark):
    positive_labels = labels(spark, [(n, 1) for n in range(400) if is_good(n)])
    docs = documents(spark, make_mixed_quality_rows(range(800)) + EDGE_CASE_ROWS)
    classifier = fit_quality_classifier(docs, positive_labels)
    assert classifier.prior == pytest.approx(0.75, abs=0.08)
    eval_rows = make_mixed_quality_rows(range(800, 900)) + EDGE_CASE_ROWS
    scores = score_quality(documents(spark, eval_rows), classifier).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in eval_rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert all((row.score >= 0.7) == is_good(row.doc_id) for row in scores[:100])


def test_prior_is_estimated_from_all_distinct_texts_not_just_the_sample(spark):
    doc_ids = [row.id for row in spark.range(2000).orderBy(F.xxhash64("id")).collect()]
    # 300 of the 400 sampled texts are good, compared with 600 of all 1,200 distinct texts.
    good_seeds, junk_seeds = (
        [n for n in range(400, 2400) if is_good(n) == label] for label in (True, False)
    )
    seeds = [*range(400), *good_seeds[:300], *junk_seeds[:500]]
    texts = [text for _, text in make_mixed_quality_rows(seeds)]
    docs = documents(spark, list(zip(doc_ids, texts + [texts[-1]] * 800)))
    positive_labels = labels(
        spark, [(doc_id, 1) for doc_id, n in zip(doc_ids, seeds) if is_good(n)][200:]
    )
    classifier = fit_quality_classifier(docs, positive_labels, max_rows=400)
    assert classifier.prior == pytest.approx(0.5, abs=0.08)


def test_empty_training_data_gives_neutral_scores(spark):
    empty_docs = documents(spark, [])
    empty_labels = labels(spark, [])
    single_doc = documents(spark, [(1, make_prose(1))])
    model = fit_quality_model(empty_docs, empty_labels)
    classifier = fit_quality_classifier(empty_docs, empty_labels)
    assert apply_rules(single_doc, model).first().quality == 0.5
    assert score_quality(single_doc, classifier).first().score == 0.5
    assert (
        apply_rules(empty_docs, model).isEmpty()
        and score_quality(empty_docs, classifier).isEmpty()
    )


def test_quality_queries_match_sample_labels(spark, sample_dir):
    labels_df = read_labels(spark, sample_dir, "quality")
    predictions = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert (
        np.mean([row.kept == row.label for row in predictions if not row.base_failed])
        > 0.98
    )
    scores = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert (
        np.mean([row.predicted == row.label for row in scores if row.held_out]) > 0.95
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, [(n, "copy" if n < 30 else f"text {n}") for n in range(40)])
    labels_df = labels(spark, [(n, int(n > 2)) for n in range(39)] + [(39, 7)])
    expected = [("copy", 1), *((f"text {n}", 1) for n in range(30, 39))]
    assert to_multiset(sample_labelled_texts(docs, labels_df, 100)) == to_multiset(
        expected
    )
    assert sample_labelled_texts(docs, labels_df, 3).count() <= 3


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(3 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((3, -1), abs=0.1)


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    is_labelled_positive = np.array([1, 0])
    assert risk_gradient(np.array([0.0, 0.0]), is_labelled_positive, 0.5)[0] < 0
    assert risk_gradient(np.array([9.0, 0.0]), is_labelled_positive, 0.5)[0] > 0
