"""Maximal scoring segments and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The token range from ``start`` up to ``end``, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal scoring segments from the positive-scoring tokens in linear time (Ruzzo and Tompa, 1999)."""
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting cumulative score.
    previous_lower: list[int] = []
    for segment in positive_segments:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].before >= segment.before:
                index = previous_lower[index]
            if index < 0 or segments[index].after >= segment.after:
                break
            segment = Segment(
                segments[index].start,
                segment.end,
                segments[index].before,
                segment.after,
            )
            merge_start, index = index, previous_lower[index]
            del segments[merge_start:], previous_lower[merge_start:]
        segments.append(segment)
        previous_lower.append(index)
    return segments


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model that expects ``n * exp(log_rate - decay * s)`` segments scoring at least s in a text of n tokens.

    A text's maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, n_segments: int, total_score: float, tokens: int) -> "ExtremeValueLaw":
        """Fit by maximum likelihood, given the segment count, total score and token count of a background sample.

        A pseudocount of one segment with score 1, the theoretical value for log-odds, handles having no segments.
        """
        return cls(
            math.log((n_segments + 1) / (tokens + 1)),
            (n_segments + 1) / (total_score + 1),
        )

    def surprise(self, scores: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the negative log of the E-value, the number of segments expected to reach each score by chance."""
        return self.decay * scores - self.log_rate - np.log(tokens)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with a single feature."""

    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        prior: "Logistic",
    ) -> "Logistic":
        """Fit to a histogram using Newton's method.

        Weak L2 regularisation shrinks the weights towards ``prior``, which is the result when there is no data.
        """
        design = np.column_stack((np.ones(len(values)), values))
        prior_mean = (prior.intercept, prior.slope)
        l2 = 0.1

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return counts @ (
                np.logaddexp(0, logits) - labels * logits
            ) + l2 / 2 * np.sum((weights - prior_mean) ** 2)

        weights = np.array(prior_mean, float)
        for _ in range(100):
            probabilities = cls(*weights)(values)
            gradient = design.T @ (counts * (probabilities - labels)) + l2 * (
                weights - prior_mean
            )
            hessian = (
                design.T * counts * probabilities * (1 - probabilities)
            ) @ design + l2 * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            weights = min(
                (weights - step / 2**halvings for halvings in range(12)), key=loss
            )
        return cls(*weights.tolist())

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.intercept + self.slope * values)))
