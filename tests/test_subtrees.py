"""Tests for correctness and memory usage when growing subtrees in a single task."""

import numpy as np
import pytest

from flowlens.operators.trees import subtrees
from flowlens.operators.trees.blocks import TrainingChunk
from flowlens.operators.trees.nodes import StoppingCriteria
from tests import brute_force as slow
from tests.support import measure_peak_bytes


def grow_from_root(x, y, stopping_criteria):
    chunk = TrainingChunk(x, y, np.arange(len(y)), np.zeros_like(y), np.ones(len(y)))
    return subtrees.grow_subtrees(
        chunk, np.array([0]), np.array(["T"], object), stopping_criteria
    )


def test_split_scores_are_not_materialized_for_every_row_and_feature():
    rng = np.random.default_rng(0)
    x = rng.random((14, 70_000))
    y = (rng.random(70_000) < 0.03).astype(int)
    assert (
        measure_peak_bytes(lambda: grow_from_root(x, y, StoppingCriteria(max_depth=3)))
        < 2.5 * x.nbytes
    )


def test_subtrees_grown_in_one_task_match_subtrees_grown_separately():
    rng = np.random.default_rng(2)
    x = rng.random((3, 400)).round(1)
    y = rng.integers(0, 3, 400)
    root_ids = rng.integers(0, 7, 400)
    chunk = TrainingChunk(x, y, np.arange(400), root_ids, np.ones(400))
    nodes = subtrees.grow_subtrees(
        chunk, np.arange(7), np.array(["T"] * 7, object), StoppingCriteria()
    )
    for i in range(7):
        expected = grow_from_root(
            x[:, root_ids == i], y[root_ids == i], StoppingCriteria()
        )
        for name in ("path", "axis", "threshold"):
            assert np.array_equal(
                getattr(nodes, name)[nodes.tree == i], getattr(expected, name)
            )


@pytest.mark.parametrize("n_classes", [2, 5])
def test_splits_distinguish_values_differing_only_in_low_order_bits(
    monkeypatch, n_classes
):
    monkeypatch.setattr(subtrees, "_ENTRIES_AT_ONCE", 100)
    rng = np.random.default_rng(1)
    x = rng.choice([-1, 1], (3, 150)) * (1 + rng.integers(0, 40, (3, 150)) * 2.0**-50)
    y = rng.integers(0, n_classes, 150)
    nodes = grow_from_root(x, y, StoppingCriteria())
    rows = [dict(zip("abcy", row)) for row in zip(*x.tolist(), y.tolist())]
    splits = zip(nodes.path, nodes.axis, nodes.threshold, strict=True)
    expected = {
        p: (n.feature, n.threshold) for p, n in slow.grow(rows, "abc", "y").items()
    }
    assert {
        p: ("abc"[a], t) if a >= 0 else (None, None) for p, a, t in splits
    } == expected
