"""Tests for memory usage and counter overflow in the per-task class histograms of large nodes."""

import numpy as np

from flowlens.operators.trees.blocks import BlockGroup
from flowlens.operators.trees.cells import _NodeHistogram


def make_single_cell_slab(n_features, n_rows):
    x = np.zeros((n_features, n_rows))
    return BlockGroup(x, np.zeros(n_rows, np.uint16), x.astype(np.uint8), {})


def test_histogram_with_many_classes_uses_compact_counters():
    histogram = _NodeHistogram(14, 128, 30)
    histogram.add(
        make_single_cell_slab(14, 1000), np.arange(1000), np.ones(1000, np.uint8)
    )
    assert histogram.n_bytes < 3 * 14 * 128 * 30


def test_counters_avoid_overflow_and_apply_weights_from_later_batches():
    histogram = _NodeHistogram(1, 2, 2)
    block_group = make_single_cell_slab(1, 65_279)
    for n_rows, weight in ((255, 1), (1, 1), (65_279, 1), (1, 1), (4, 200)):
        histogram.add(block_group, np.arange(n_rows), np.full(n_rows, weight, np.uint8))
    assert histogram.counts(0)[["n_stored", "n"]].tolist() == [(65_540, 66_336)]
