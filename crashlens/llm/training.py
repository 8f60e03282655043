"""Bounded sampling of training data, and calibration of raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.corpus import text_or_empty

_NEWTON_STEPS = 100
_RIDGE = 1e-3


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by hash and return their ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 or 1 are ignored. Texts are
    deduplicated so that no large group of copies dominates. Conflicting labels are resolved by
    majority vote, with ties going to 1.
    """
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(majority_label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("text").agg(majority_label)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps raw scores to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit Platt scaling. The scores must be out-of-sample to avoid label leakage.

        Label smoothing keeps the parameters finite when classes are separable, small or missing.
        """
        n_positive = np.sum(labels == 1)
        n_negative = np.sum(labels == 0)
        if not (n_positive and n_negative):
            return cls(0.0, float(np.log((n_positive + 1) / (n_negative + 1))))
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            logits = inputs @ params
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + _RIDGE * params @ params / 2
            )

        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(inputs @ params)
            hessian = (
                inputs.T * probabilities * (1 - probabilities)
            ) @ inputs + _RIDGE * np.eye(2)
            step = np.linalg.solve(
                hessian, inputs.T @ (probabilities - targets) + _RIDGE * params
            )
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*params.tolist())
