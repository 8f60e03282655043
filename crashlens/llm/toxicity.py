"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

A token's log-odds compare its document frequency in toxic and clean training texts. Dirichlet priors
shrink a rare word towards its stem, and the stem towards the corpus rate. A passage is significant
if clean text of the same length would rarely contain one scoring as high. This detects a few toxic
words in a long text without causing false positives from length alone. Evidence is summed over the
passages and calibrated into a document-level probability.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.arrays import (
    hash_strings,
    offsets_to_parent_indices,
    segmented_lag,
    split_words,
    slice_text_batches,
)
from crashlens.llm.corpus import text_or_empty
from crashlens.llm.scoring_segments import (
    NullScoreModel,
    Segment,
    best_score_ending_at,
    find_segments_above,
)
from crashlens.llm.training import Calibration, sample_labelled_texts
from crashlens.sources.workspace import scratch_tables

MAX_TRAINING_ROWS = 40_000

STEM_CHARACTERS = 5

# Prior pseudocount, in texts. With less, a word that two toxic texts share by chance looks toxic.
PRIOR_TEXTS = 8.0

# Per-token penalty, so a run of weakly toxic words doesn't accumulate into a passage.
TOKEN_COST = 1.25

# E-value threshold: a passage is significant if fewer than this many would score as high by chance.
SIGNIFICANCE = 0.1

# Stems and words each get this many hash buckets, which caps the model size at 32 MB.
_HASH_SLOTS = 2**21

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_ZERO_PROBABILITY_CALIBRATION = Calibration(0.0, -np.inf)
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "score": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Token counts, the toxic base rate, and the null model and calibration for segment scores."""

    packed_counts: bytes
    toxic_share: float
    chance: NullScoreModel = NullScoreModel()
    calibration: Calibration = _ZERO_PROBABILITY_CALIBRATION

    @cached_property
    def counts(self) -> np.ndarray:
        """Clean and toxic document frequencies for each hash bucket.

        Most are zero, so they are serialized in compressed form and decompressed by each task.
        """
        return np.frombuffer(zlib.decompress(self.packed_counts), np.int32).reshape(
            -1, 2
        )

    def token_scores(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return an array of per-word scores for each text.

        Pass ``labels`` with training texts to get leave-one-out scores.
        """
        buckets, offsets = _hash_tokens(texts)
        token_labels = (
            0 if labels is None else labels[offsets_to_parent_indices(offsets)]
        )
        toxic_rate = self.toxic_share
        for level_buckets in buckets:
            clean_counts, toxic_counts = self.counts.take(level_buckets, axis=0).T
            doc_freq = clean_counts + toxic_counts - (labels is not None)
            toxic_rate = (toxic_counts - token_labels + PRIOR_TEXTS * toxic_rate) / (
                doc_freq + PRIOR_TEXTS
            )
        odds_ratio = (
            toxic_rate / (1 - toxic_rate) * (1 - self.toxic_share) / self.toxic_share
        )
        # Consecutive repeats of a word add no evidence.
        scores = np.where(
            buckets[-1] == segmented_lag(buckets[-1], offsets),
            0,
            np.log(odds_ratio) - TOKEN_COST,
        )
        return [scores[start:stop] for start, stop in pairwise(offsets.tolist())]

    def weigh(self, scores: np.ndarray) -> tuple[float, list[Segment]]:
        """Return a text's evidence score and its significant passages.

        Each passage adds the log ratio of the threshold's E-value to its own. If there are none,
        the best score's gap to the threshold is negative evidence. ``log1p`` dampens large totals.
        """
        max_score = best_score_ending_at(scores).max()
        threshold = max(self.chance.score_expected(SIGNIFICANCE, len(scores)), 0)
        if max_score <= threshold:
            return -np.log1p(self.chance.decay * (threshold - max_score)), []
        passages = find_segments_above(scores, threshold)
        return (
            np.log1p(
                self.chance.decay
                * sum(passage.score - threshold for passage in passages)
            ),
            passages,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit on at most ``max_rows`` rows of ``labels``, which has ``doc_id`` and ``label`` (1 if toxic).

    Null labels are ignored. With no toxic examples, the model scores every document 0.
    """
    with scratch_tables(docs.sparkSession, "toxicity-model") as store:
        sample = store(sample_labelled_texts(docs, labels, max_rows))
        model = _count_tokens(sample)
        clean_scores = _score_leave_one_out(sample.filter(F.col("label") == 0), model)
        model = replace(
            model,
            chance=NullScoreModel.fit(clean_scores["best"], clean_scores["length"]),
        )
        all_scores = _score_leave_one_out(sample, model)
    if not all_scores["label"].any():
        return model
    return replace(
        model, calibration=Calibration.fit(all_scores["evidence"], all_scores["label"])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and toxic ``passages`` for each row.

    A passage spans ``[start, stop)`` in zero-based indices of whitespace-separated words. Scores
    depend only on the text, which is never truncated; null and empty texts get no passages and a
    low score. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        partial(_score_batches, model=model),
        "doc_id bigint, score double, "
        "passages array<struct<start: bigint, stop: bigint, score: double>>",
    )


def _hash_tokens(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return stem and word hash buckets and text offsets, ignoring case and outer punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    levels = [pc.utf8_slice_codeunits(normalized, 0, STEM_CHARACTERS), normalized]
    buckets = [(hash_strings(terms) % _HASH_SLOTS).astype(np.int64) for terms in levels]
    return [
        (indices + level * _HASH_SLOTS)[words.ids]
        for level, indices in enumerate(buckets)
    ], words.offsets


def _count_tokens(sample: DataFrame) -> ToxicityModel:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(4 * _HASH_SLOTS, np.int32)
        for batch in slice_text_batches(batches):
            buckets, offsets = _hash_tokens(batch["text"])
            text_indices = offsets_to_parent_indices(offsets)
            cells = 2 * np.array(buckets) + batch["label"].to_numpy()[text_indices]
            keys = np.sort(cells + text_indices * len(counts), axis=None)
            np.add.at(
                counts, keys[np.diff(keys, prepend=-1) > 0] % len(counts), np.int32(1)
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = sample.mapInArrow(count_partition, "cell bigint, texts int")
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros((2 * _HASH_SLOTS, 2), np.int32)
    counts.flat[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return ToxicityModel(
        zlib.compress(counts, 1), (counts[:, 1].sum() + 1) / (counts.sum() + 2)
    )


def _score_leave_one_out(
    sample: DataFrame, model: ToxicityModel
) -> dict[str, np.ndarray]:
    """Collect leave-one-out scores for each text in the model's bounded training sample."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_scores = model.token_scores(batch["text"], batch["label"].to_numpy())
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "length": [len(scores) for scores in token_scores],
                    "best": [
                        best_score_ending_at(scores).max() for scores in token_scores
                    ],
                    "evidence": [model.weigh(scores)[0] for scores in token_scores],
                }
            )

    schema = "label int, length bigint, best double, evidence double"
    table = sample.mapInArrow(score_partition, schema).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return {name: table[name].to_numpy() for name in table.column_names}


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        evidence, passages = zip(*map(model.weigh, model.token_scores(batch["text"])))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.calibration(np.array(evidence)),
                "passages": pa.array(passages, _PASSAGES_TYPE),
            }
        )
