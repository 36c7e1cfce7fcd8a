"""Gini split criterion.

Here, *impurity* is the Gini index weighted by row count. This makes it additive, so the best split
minimizes the sum of the left and right impurities.
"""

from collections.abc import Iterable
from fractions import Fraction

import numpy as np


def exact_impurity(class_counts: Iterable[int]) -> Fraction:
    """Compute impurity as an exact fraction, for comparisons too close for floating point."""
    counts = [int(count) for count in class_counts]
    n = sum(counts)
    return Fraction(n * n - sum(count * count for count in counts), n or 1)


def impurity(counts: np.ndarray) -> np.ndarray:
    """Compute the impurity of each row of a class count matrix."""
    n = counts.sum(axis=1)
    return n - np.square(counts, dtype=np.float64).sum(axis=1) / np.maximum(n, 1)


def impurity_lower_bound(
    below: np.ndarray, inside: np.ndarray, above: np.ndarray
) -> np.ndarray:
    """Return an impurity lower bound with `below` left, `above` right and `inside` on either side.

    Impurity is the sum of squared distances of one-hot labels from their mean. When up to m rows are
    added to a child of size n, each adds at least n / (n + m) times its squared distance from that
    child's mean.
    """
    n_inside = inside.sum(axis=1, keepdims=True)

    def compute_min_cost(child_counts: np.ndarray) -> np.ndarray:
        n = child_counts.sum(axis=1, keepdims=True)
        probs = child_counts / np.maximum(n, 1)
        return (
            n
            / (n + n_inside)
            * (1 - 2 * probs + np.square(probs).sum(axis=1, keepdims=True))
        )

    min_increase = (
        inside * np.minimum(compute_min_cost(below), compute_min_cost(above))
    ).sum(axis=1)
    return impurity(below) + impurity(above) + min_increase


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint threshold of adjacent values, or `lower` if it rounds to `upper`."""
    with np.errstate(over="ignore"):
        total = lower + upper
    middle = np.where(np.isfinite(total), total / 2, lower / 2 + upper / 2)
    return np.where(middle < upper, middle, lower)
