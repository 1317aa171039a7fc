"""Conversions between probabilities and log-odds."""

import numpy as np


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(log_odds, np.float64))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1. Laplace smoothing makes them finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
