"""Tests for shard search when bounding boxes prune few candidates."""

import numpy as np

from flowlens.operators.neighbors.boxes import Boxes
from flowlens.operators.neighbors.distances import CANBERRA
from flowlens.operators.neighbors.shard import SearchParams, Shard


def test_queries_with_many_candidate_leaves_use_small_batches(monkeypatch):
    pair_counts, original_within = [], Boxes.within

    def spy_within(*args):
        pairs = original_within(*args)
        pair_counts.append(len(pairs[0]))
        return pairs

    monkeypatch.setattr(Boxes, "within", spy_within)
    x, queries = np.split(
        np.random.default_rng(0).random((14, 16_300)), [16_000], axis=1
    )
    result = Shard.build(SearchParams(5, CANBERRA), np.arange(16_000), x).nearest(
        queries
    )
    assert max(pair_counts) < 100_000 < sum(pair_counts)
    for query, neighbors in zip(queries.T[::10, :, None], result[::10], strict=True):
        distances = (abs(x - query) / (x + query)).sum(axis=0)
        assert neighbors.imag.tolist() == distances.argsort()[:5].tolist()
