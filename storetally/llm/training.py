"""Shared utilities for the small classifiers: gradient descent on a bounded sample, calibration on all labelled rows.

Thresholds and probabilities are derived from the scores of all labelled rows, which Spark aggregates into a histogram.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit

NUM_BINS = 4096

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_with_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )


@dataclass(frozen=True)
class ScoreHistogram:
    """Counts of positive and negative rows per score bin, with bin boundaries in ``edges``."""

    edges: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, score: Column, label: Column, low: float, high: float
    ) -> "ScoreHistogram":
        """Build a histogram of all rows. Scores below ``low`` or above ``high`` are clamped to the outer bins."""
        scored_df = df.select(score.alias("score"), label.cast("int").alias("positive"))
        raw_bin = floor((col("score") - low) / (high - low) * NUM_BINS)
        bins_df = scored_df.groupBy(
            "positive", least(greatest(raw_bin, lit(0)), lit(NUM_BINS - 1))
        ).count()
        counts = np.zeros((2, NUM_BINS))
        for is_positive, bin_index, count in bins_df.collect():
            counts[is_positive, bin_index] = count
        return cls(np.linspace(low, high, NUM_BINS + 1), counts[1], counts[0])

    def best_threshold(
        self,
        min_recall: float = 0.0,
        max_false_rate: float = 1.0,
        groups: Sequence["ScoreHistogram"] = (),
    ) -> float:
        """Return the decision threshold with the fewest errors that meets the recall and false positive rate limits.

        ``min_recall`` also applies to each of the ``groups``, which are subsets of these rows with the same bin edges.
        Ties resolve to the middle threshold, which leaves the widest margin for unseen rows.
        """
        false_negatives = np.concatenate([[0], np.cumsum(self.positives)])
        false_positives = self.negatives.sum() - np.concatenate(
            [[0], np.cumsum(self.negatives)]
        )
        is_feasible = (false_negatives <= (1 - min_recall) * false_negatives[-1]) & (
            false_positives <= max_false_rate * false_positives[0]
        )
        for group in groups:
            is_feasible[1:] &= (
                np.cumsum(group.positives) <= (1 - min_recall) * group.positives.sum()
            )
        if not is_feasible.any():
            raise ValueError(
                f"no threshold has a recall of {min_recall} at a false rate of {max_false_rate}"
            )
        errors = np.where(is_feasible, false_negatives + false_positives, np.inf)
        best_indices = np.flatnonzero(errors == errors.min())
        return float(self.edges[best_indices[len(best_indices) // 2]])

    def platt_scaling(self) -> tuple[float, float]:
        """Fit the slope and intercept that map scores to log odds (Platt, 1999) using damped Newton steps."""
        num_positives = self.positives.sum()
        num_negatives = self.negatives.sum()
        bin_counts = self.positives + self.negatives
        targets = self.positives * (num_positives + 1) / (
            num_positives + 2
        ) + self.negatives / (num_negatives + 2)
        design = np.column_stack(
            [(self.edges[:-1] + self.edges[1:]) / 2, np.ones(NUM_BINS)]
        )
        coefficients = np.zeros(2)
        for _ in range(100):
            probs = sigmoid(design @ coefficients)
            hessian = (
                design.T * (bin_counts * probs * (1 - probs))
            ) @ design + 1e-6 * np.eye(2)
            coefficients -= 0.5 * np.linalg.solve(
                hessian, design.T @ (bin_counts * probs - targets)
            )
        return float(coefficients[0]), float(coefficients[1])
