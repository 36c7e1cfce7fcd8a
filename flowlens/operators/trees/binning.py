"""Quantile binning to limit the candidate split thresholds of a decision tree."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from flowlens.operators.arrays import run_starts, sample_matrix
from flowlens.operators.trees.gini import midpoint

SAMPLE_ROWS_PER_BIN = 64


def compute_bin_edges(
    train_df: DataFrame, id_column: str, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Compute ascending thresholds that split each feature into about `bins` equal-frequency bins.

    Thresholds come from a sample that depends only on the ids. A value frequent enough to fill a
    bin, such as a well-known port, gets a threshold on both sides.
    """
    sample = sample_matrix(
        train_df, features, SAMPLE_ROWS_PER_BIN * bins, train_df.count(), id_column
    )
    edges = []
    for column in sample:
        values, counts = np.unique(column, return_counts=True)
        bin_indices = run_starts(counts) * bins // len(column)
        is_frequent = counts * bins >= len(column)
        is_boundary = (
            (np.diff(bin_indices) > 0) | is_frequent[1:] | (len(values) <= bins)
        )
        edges.append(midpoint(values[:-1], values[1:])[is_boundary])
    return edges
