"""Quality filters with fixed thresholds on length, repetition and predicted quality.

The quality probability comes from a logistic regression on hashed word and character n-grams,
calibrated on a held-out validation set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.arrays import slice_text_batches
from crashlens.llm.corpus import text_or_empty
from crashlens.llm.linear_models import (
    LinearModel,
    fit_linear_model,
    collect_margins,
    train_validation_split,
)
from crashlens.llm.text_features import TextFeatures
from crashlens.llm.text_measures import METRICS
from crashlens.llm.training import Calibration, sample_labelled_texts, sigmoid
from crashlens.sources.workspace import scratch_tables

MAX_TRAINING_ROWS = 16_000

_QUALITY_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in METRICS),
        "base_failed boolean, kept boolean, quality double",
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Limits on word count, repeated-word percentage and quality probability for a text to pass."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LinearModel:
    """Fit a calibrated quality model on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality); null labels are ignored. Unless
    both classes are present, all texts get the same probability, which is biased towards the
    observed class, or 0.5 if there are no labels.
    """
    with scratch_tables(docs.sparkSession, "quality-model") as store:
        training, validation = train_validation_split(
            store(sample_labelled_texts(docs, labels, max_rows))
        )
        model = fit_linear_model(training, _logistic_gradient)
        return replace(
            model, calibration=Calibration.fit(*collect_margins(validation, model))
        )


def apply_rules(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``base_failed``, ``kept`` and ``quality``.

    ``base_failed`` is true if the text fails the length or repetition rule, regardless of quality.
    Values exactly on a threshold pass. Texts are evaluated in full; null and empty texts have no
    words and fail. Duplicate rows and rows with null ids are preserved. Other columns are ignored,
    and empty input produces empty output.
    """
    results = docs.select(
        "doc_id", _evaluate_quality(model, thresholds).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def filter_documents(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with all columns unchanged."""
    return docs.filter(_evaluate_quality(model, thresholds)["kept"])


def _logistic_gradient(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (sigmoid(margins) - labels) / len(labels)


def _evaluate_quality(model: LinearModel, thresholds: QualityThresholds) -> Column:
    def evaluate_slice(texts: pa.Array) -> pa.StructArray:
        features = TextFeatures(texts)
        metrics = features.measures
        quality = model.probabilities(features)
        base_failed = (metrics["n_words"] < thresholds.min_words) | (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        passed = ~base_failed & (quality >= thresholds.min_quality)
        columns = {
            **metrics,
            "base_failed": base_failed,
            "kept": passed,
            "quality": quality,
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(_QUALITY_RESULT_SCHEMA)
    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield evaluate_slice(batch["text"])

    return evaluate_batches(text_or_empty())
