"""Find high-scoring segments in a score sequence and estimate their statistical significance."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_DECAY_CANDIDATES = np.geomspace(0.05, 5, 200)


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores at its start (``low``) and end (``high``).

    ``lower`` is the index of the nearest preceding candidate with a smaller ``low``, or -1.
    """

    start: int
    stop: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: list[float]) -> list[Segment]:
    """Return all maximal-scoring segments in order. Runs in linear time.

    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences"
    (1999). A new segment is merged with earlier ones as long as this lowers its starting cumulative
    score and its ending cumulative score remains the highest.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        start, low, total = index, total, total + score
        if score <= 0:
            continue
        prev_index = len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].high >= total:
                break
            previous = candidates[prev_index]
            del candidates[prev_index:]
            start = previous.start
            low = previous.low
            prev_index = previous.lower
        candidates.append(_Candidate(start, index + 1, low, total, prev_index))
    return [Segment(c.start, c.stop, c.high - c.low) for c in candidates]


def best_score_ending_at(scores: np.ndarray) -> np.ndarray:
    """Return the best score of a segment ending at each of the ``len(scores) + 1`` boundaries."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    return prefix_sums - np.minimum.accumulate(prefix_sums)


def find_segments_above(scores: np.ndarray, threshold: float) -> list[Segment]:
    """Return the maximal-scoring segments above ``threshold``, which must be non-negative.

    No segment crosses a boundary where the best score is zero, so the sequence is split at those
    boundaries and only regions that exceed the threshold are scanned.
    """
    best_scores = best_score_ending_at(scores)
    boundaries = np.append(np.flatnonzero(best_scores == 0), len(best_scores))
    regions = np.unique(
        np.searchsorted(boundaries, np.flatnonzero(best_scores > threshold))
    )
    return [
        Segment(start + segment.start, start + segment.stop, segment.score)
        for start, stop in zip(
            boundaries[regions - 1].tolist(), boundaries[regions].tolist()
        )
        for segment in find_maximal_segments(scores[start:stop].tolist())
        if segment.score > threshold
    ]


@dataclass(frozen=True)
class NullScoreModel:
    """Null model for segment scores.

    In ``n`` tokens, ``rate * n * exp(-decay * s)`` segments are expected to reach score ``s`` by
    chance. The best score thus has an extreme-value distribution; see Karlin and Altschul, "Methods
    for assessing the statistical significance of molecular sequence features" (1990).
    """

    decay: float = 1.0
    rate: float = 1.0

    @classmethod
    def fit(cls, best_scores: np.ndarray, lengths: np.ndarray) -> NullScoreModel:
        """Fit the model to the best scores of background sequences by maximum likelihood.

        A best score of zero is censored: it only indicates that there was no positive segment.
        """
        positive_scores = best_scores[best_scores > 0]
        if not len(positive_scores):
            return cls(rate=1 / (1 + lengths.sum()))
        log_exposures = np.array(
            [
                np.logaddexp.reduce(np.log1p(lengths) - decay * best_scores)
                for decay in _DECAY_CANDIDATES
            ]
        )
        best_index = np.argmax(
            np.log(_DECAY_CANDIDATES)
            - _DECAY_CANDIDATES * positive_scores.mean()
            - log_exposures
        )
        return cls(
            float(_DECAY_CANDIDATES[best_index]),
            float(len(positive_scores) * np.exp(-log_exposures[best_index])),
        )

    def score_expected(self, e_value: float, length: int) -> float:
        """Return the score reached by chance an average of ``e_value`` times per sequence."""
        return np.log(self.rate * (length + 1) / e_value) / self.decay
