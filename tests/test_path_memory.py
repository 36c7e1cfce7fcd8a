"""Tests for task memory usage when looking up the subtrees of deep nodes."""

import numpy as np
import pyarrow as pa

from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.trees.crown import Crown
from tests.support import measure_peak_bytes


def test_node_paths_are_read_without_copying():
    splits = AxisSplits.breadth_first(np.array([0, LEAF, LEAF]), np.array([0.5, 0, 0]))
    top_tree = Crown(
        ("a",), pa.array([0], pa.int32()), splits, np.array([0, 1, 1]), np.zeros(3, int)
    )
    paths = pa.array(["TRR", *["T", "TL" + "R" * 400, "TR" + "L" * 400] * 5000])[1:]
    tree_ids = pa.array(np.zeros(len(paths), np.int32))
    assert top_tree.subtrees_of_nodes(tree_ids, paths).tolist() == [0, 1, 2] * 5000
    assert (
        measure_peak_bytes(lambda: top_tree.subtrees_of_nodes(tree_ids, paths))
        < paths.nbytes / 2
    )
