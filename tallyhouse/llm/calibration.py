"""Convert classifier margins to probabilities using Platt scaling."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_SPREAD = 0.005


@dataclass(frozen=True)
class Calibration:
    """A logistic curve over the inverse hyperbolic sine of the standardised margin.

    Short texts produce extreme margins, which would flatten the fitted curve on a linear scale.
    """

    centre: float = 0.0
    spread: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability of the positive class (label 1)."""
        logit = (
            self.slope * F.asinh((margin - self.centre) / self.spread) + self.intercept
        )
        return 1 / (1 + F.exp(-logit))


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, centre: float
) -> Calibration:
    """Fit the calibration curve to smoothed labels using Newton's method with step halving.

    `centre` is the margin of a text with no informative features. If either class is missing or
    all margins are equal, the result always predicts the smoothed positive rate.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all() or np.ptp(margins) < 1e-12:
        negative_weight, positive_weight = np.bincount(labels, weights, minlength=2) + 1
        return Calibration(intercept=float(np.log(positive_weight / negative_weight)))
    # Use a one-sided spread: only negatives deviating towards the positives affect separability.
    deviations = np.maximum(margins[labels == 0] - centre, 0)
    spread = max(float(np.sqrt(np.mean(deviations**2))), _MIN_SPREAD)
    features = np.column_stack(
        [np.arcsinh((margins - centre) / spread), np.ones_like(margins)]
    )
    targets = np.where(
        labels == 1, 1 - 1 / (class_counts[1] + 2), 1 / (class_counts[0] + 2)
    )

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(centre, spread, *coefs.tolist())
