"""Positive-unlabelled (PU) quality classifier, trained on trusted texts without negative examples.

The corpus is a mixture of positive (high-quality) and negative texts. Given the class prior, the
negative risk is the unlabelled risk minus the prior-weighted risk on trusted texts. Training
minimises this unbiased estimate but keeps the negative-class term from falling below zero to prevent
overfitting; see Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.corpus import text_or_empty
from crashlens.llm.linear_models import (
    LinearModel,
    fit_linear_model,
    collect_margins,
    train_validation_split,
    with_margins,
)
from crashlens.llm.training import sample_labelled_texts, sigmoid
from crashlens.sources.workspace import scratch_tables

MAX_TRAINING_ROWS = 8000

# The first model is only used to rank texts, so the choice of prior doesn't matter.
_NEUTRAL_PRIOR = 0.5
_PRIOR_RANGE = (0.01, 1.0)

# Overestimating the prior lets the model predict all positives, while underestimating it only scales
# probabilities down. Train with this fraction of the estimate, then rescale when scoring.
_PRIOR_CONFIDENCE_FACTOR = 0.85


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model, the estimated class prior, and the model's output for a certain positive."""

    model: LinearModel
    prior: float
    ceiling: float


def fit_quality_classifier(
    docs: DataFrame, trusted_ids: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityClassifier:
    """Fit with each ``doc_id`` in ``trusted_ids`` as a positive and all documents as unlabelled.

    At most ``max_rows`` of each set are sampled to fit the weights; the prior is estimated from all
    documents. If there are no trusted texts, every score is 0.5.
    """
    positives = sample_labelled_texts(
        docs, trusted_ids.select("doc_id", F.lit(1).alias("label")), max_rows
    )
    unlabelled = sample_labelled_texts(
        docs, docs.select("doc_id", F.lit(0).alias("label")), max_rows
    )
    with scratch_tables(docs.sparkSession, "quality-classifier") as store:
        sample = store(positives.union(unlabelled))
        training, validation = train_validation_split(sample)
        ranker = fit_linear_model(
            training, partial(risk_gradient, prior=_NEUTRAL_PRIOR)
        )
        prior = estimate_prior(docs, training, validation, ranker)
        model = fit_linear_model(
            sample, partial(risk_gradient, prior=_PRIOR_CONFIDENCE_FACTOR * prior)
        )
    return QualityClassifier(
        model, prior, _PRIOR_CONFIDENCE_FACTOR if model.weights.any() else 1.0
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    Scores depend only on the text, which is never truncated; null is scored as an empty string.
    Duplicate rows and rows with null ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    margins = with_margins(docs.select("doc_id", text_or_empty()), classifier.model)
    probability = 1 / (1 + F.exp(-F.col("margin"))) / classifier.ceiling
    return margins.select("doc_id", F.least(probability, F.lit(1.0)).alias("score"))


def estimate_prior(
    docs: DataFrame, training: DataFrame, validation: DataFrame, ranker: LinearModel
) -> float:
    """Estimate the class prior over distinct texts, using a ``ranker`` fitted on ``training``.

    Above a high enough margin all texts are positive, so the unlabelled tail fraction is the prior
    times the positive tail fraction. The threshold minimises the upper confidence bound on that
    ratio; see Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

    In-sample margins are biased and are not used. Unlabelled training texts are a random sample and
    can be excluded. Excluding texts trained on only as positives would bias the prior downwards, so
    they are assumed to follow the margin distribution of the positives in ``validation``.
    """
    positive_margins, _ = collect_margins(
        validation.filter(F.col("label") == 1), ranker
    )
    if not len(positive_margins):
        return _NEUTRAL_PRIOR
    histogram = _compute_margin_histogram(
        _compute_out_of_sample_margins(docs, training, ranker), positive_margins
    )
    if not histogram.any():
        return _NEUTRAL_PRIOR
    training_labels = training.groupBy("text").agg(F.min("label").alias("label"))
    num_positive_only = training_labels.filter(F.col("label") == 1).count()
    num_unlabelled = histogram.sum() + num_positive_only
    positive_tail = 1 - np.searchsorted(positive_margins, positive_margins) / len(
        positive_margins
    )
    unseen_tail_counts = histogram.sum() - np.cumsum(histogram[:-1])
    unlabelled_tail = (
        unseen_tail_counts + num_positive_only * positive_tail
    ) / num_unlabelled
    confidence_radius = len(positive_margins) ** -0.5 + num_unlabelled**-0.5
    best_index = np.argmin((unlabelled_tail + confidence_radius) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], *_PRIOR_RANGE)
    )


def risk_gradient(
    margins: np.ndarray, is_trusted: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative logistic risk with respect to a batch's margins.

    If the estimated negative-class risk is below zero, its gradient is reversed to increase it.
    """
    positive_mask = is_trusted == 1
    unlabelled_mask = is_trusted == 0
    if not (positive_mask.any() and unlabelled_mask.any()):
        return np.zeros(len(margins))
    positive_weights = prior * positive_mask / positive_mask.sum()
    negative_weights = unlabelled_mask / unlabelled_mask.sum() - positive_weights
    if negative_weights @ np.logaddexp(0, margins) < 0:
        negative_weights = -negative_weights
    return negative_weights * sigmoid(margins) - positive_weights * sigmoid(-margins)


def _compute_out_of_sample_margins(
    docs: DataFrame, training: DataFrame, ranker: LinearModel
) -> DataFrame:
    """Compute the ``margin`` of each distinct text not in ``training``, without shuffling text."""
    key = F.unhex(F.md5("text")).alias("key")
    keyed_texts = docs.select(text_or_empty()).select(key, "text")
    unseen_texts = keyed_texts.join(
        F.broadcast(training.select(key)), "key", "left_anti"
    )
    return (
        with_margins(unseen_texts, ranker)
        .groupBy("key")
        .agg(F.min("margin").alias("margin"))
    )


def _compute_margin_histogram(margins: DataFrame, bin_edges: np.ndarray) -> np.ndarray:
    """Count rows per ``margin`` bin. Bin i holds values at or above exactly i of the sorted edges."""

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bin_indices = np.searchsorted(
                bin_edges, batch["margin"].to_numpy(), side="right"
            )
            yield pa.record_batch(
                list(np.unique(bin_indices, return_counts=True)), ["bin", "texts"]
            )

    partial_counts = margins.select("margin").mapInArrow(
        count_bins, "bin bigint, texts bigint"
    )
    bin_totals = (
        partial_counts.groupBy("bin").agg(F.sum("texts").alias("texts")).toArrow()
    )
    histogram = np.zeros(len(bin_edges) + 1, np.int64)
    histogram[bin_totals["bin"].to_numpy()] = bin_totals["texts"].to_numpy()
    return histogram
