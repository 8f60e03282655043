"""Linear text classifiers, trained per shard on the executors and combined by parameter averaging.

Averaging needs one pass and no gradient exchange; see Zinkevich et al., "Parallelized Stochastic
Gradient Descent" (2010). Shard assignment and row order depend only on the data, so the model is
deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.arrays import sizes_to_offsets, segmented_sum, slice_text_batches
from crashlens.llm.text_features import FEATURE_COUNT, TextFeatures
from crashlens.llm.training import Calibration

TEXTS_PER_SHARD = 1000

# About one in this many sampled texts is held out for evaluation or calibration.
HOLDOUT_MODULUS = 4

_TRAINING_STEPS = 400
_BATCH_SIZE = 96
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5

# Weights are quantized to integer multiples of this unit, so their sum is order-independent.
_WEIGHT_UNIT = 2.0**-16

# Maps a batch's margins and labels to the gradient of its risk with respect to the margins.
RiskGradient = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """Feature weights followed by the bias, with a calibration from margins to probabilities."""

    weights: np.ndarray
    calibration: Calibration = Calibration()

    def margins(self, features: TextFeatures) -> np.ndarray:
        return features.dot(self.weights) + self.weights[-1]

    def probabilities(self, features: TextFeatures) -> np.ndarray:
        return self.calibration(self.margins(features))


def train_validation_split(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and validation sets by text hash, keeping duplicates in the same set."""
    is_holdout = F.pmod(F.hash("text"), F.lit(HOLDOUT_MODULUS)) == 0
    return sample.filter(~is_holdout), sample.filter(is_holdout)


def fit_linear_model(sample: DataFrame, risk_gradient: RiskGradient) -> LinearModel:
    """Fit a model to a materialized ``text`` and ``label`` sample. Empty input gives zero weights."""
    num_shards = max(1, round(sample.count() / TEXTS_PER_SHARD))

    def fit_shard(shard: pa.Table) -> pa.Table:
        quantized = np.rint(_run_sgd(shard, risk_gradient) / _WEIGHT_UNIT).astype(
            np.int64
        )
        return pa.table(
            {"slot": np.flatnonzero(quantized), "units": quantized[quantized != 0]}
        )

    weight_sums = (
        sample.withColumn(
            "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot bigint, units bigint")
        .groupBy("slot")
        .agg(F.sum("units").alias("units"))
        .toArrow()
    )
    weights = np.zeros(FEATURE_COUNT + 1, np.float32)
    weights[weight_sums["slot"].to_numpy()] = (
        weight_sums["units"].to_numpy() * _WEIGHT_UNIT / num_shards
    )
    return LinearModel(weights)


def with_margins(df: DataFrame, model: LinearModel) -> DataFrame:
    """Score each row, replacing the non-null ``text`` column with the model's ``margin``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            margins = pa.array(model.margins(TextFeatures(batch["text"])))
            yield batch.drop_columns("text").append_column("margin", margins)

    return df.mapInArrow(
        score_batches, df.drop("text").withColumn("margin", F.lit(0.0)).schema
    )


def collect_margins(
    sample: DataFrame, model: LinearModel
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's margins and labels to the driver, sorted by ascending margin."""
    scored = with_margins(sample, model).toArrow().sort_by("margin")
    return scored["margin"].to_numpy(), scored["label"].to_numpy()


def _run_sgd(shard: pa.Table, risk_gradient: RiskGradient) -> np.ndarray:
    """Run mini-batch SGD with momentum and a learning rate that decays linearly to zero."""
    shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
    labels = shard["label"].to_numpy()
    text_batches = slice_text_batches(shard.to_batches())
    feature_rows = [
        row for batch in text_batches for row in TextFeatures(batch["text"]).rows()
    ]
    rng = np.random.default_rng(0)
    weights, velocity = np.zeros((2, FEATURE_COUNT + 1), np.float32)
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.choice(
            len(feature_rows), min(len(feature_rows), _BATCH_SIZE), replace=False
        )
        sizes = [len(feature_rows[i][0]) for i in batch_indices]
        feature_indices, values = map(
            np.concatenate, zip(*(feature_rows[i] for i in batch_indices))
        )
        margins = segmented_sum(
            weights.take(feature_indices) * values, sizes_to_offsets(sizes), np.float64
        )
        margin_gradient = risk_gradient(margins + weights[-1], labels[batch_indices])
        gradient = np.bincount(
            feature_indices, np.repeat(margin_gradient, sizes) * values, len(weights)
        )
        gradient[-1] = margin_gradient.sum()
        velocity = (
            _MOMENTUM * velocity + gradient.astype(np.float32) + _WEIGHT_DECAY * weights
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    return weights
