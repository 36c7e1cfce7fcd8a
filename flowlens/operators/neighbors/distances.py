"""Distance metrics defined as a sum of per-feature terms.

Each term is non-decreasing as its second argument moves away from the first. The distance to the
nearest point of a bounding box is therefore a lower bound for every point in it, which allows a
search to prune boxes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_CANBERRA_EPSILON = 1e-60


def _identity(values: np.ndarray) -> np.ndarray:
    return values


@dataclass(frozen=True)
class DistanceMetric:
    """A distance metric and its search settings. The sum of its terms is the *reduced distance*.

    Attributes:
        term: Computes one feature's contribution. `term(a, b)` may overwrite `b`.
        finish_sql: SQL template that converts the reduced distance to the true distance.
        straighten: Transforms values to a scale on which equal steps are roughly equal distances.
            Only used to choose splits.
        bend: Inverse of `straighten`.
        safety: Factor that shrinks lower bounds so rounding cannot push them above a true distance.
        power: The reduced distance is the true distance raised to this exponent.
        early_visits: Number of nearest shards to probe first, tightening the search radius for the
            rest. Useful when bounding boxes prune poorly.
    """

    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish_sql: str = "{}"
    straighten: Callable[[np.ndarray], np.ndarray] = _identity
    bend: Callable[[np.ndarray], np.ndarray] = _identity
    safety: float = 1.0
    power: int = 1
    early_visits: int = 0


def _squared_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(np.subtract(b, a, out=b), out=b)


def _absolute_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.abs(np.subtract(b, a, out=b), out=b)


def _relative_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    denominator = np.abs(b)
    denominator += np.abs(a)
    with np.errstate(invalid="ignore"):
        np.divide(_absolute_difference(a, b), denominator, out=b)
    return np.fmax(b, 0, out=b)


EUCLIDEAN = DistanceMetric(_squared_difference, finish_sql="sqrt({})", power=2)
MANHATTAN = DistanceMetric(_absolute_difference)
CANBERRA = DistanceMetric(
    _relative_difference,
    straighten=lambda values: np.arcsinh(values / _CANBERRA_EPSILON),
    bend=lambda values: np.sinh(values) * _CANBERRA_EPSILON,
    safety=1 - 1e-12,
    early_visits=4,
)
