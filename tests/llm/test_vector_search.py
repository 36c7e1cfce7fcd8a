"""Tests that the quantized block join returns the same neighbors as a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flowlens.llm import vector_search
from flowlens.llm.vector_search import find_nearest_vectors
from flowlens.runtime import create_local_dataframe
from tests.support import assert_rows_equal


def vectors(spark, rows: list[tuple]):
    df = create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["key", "block", "score", "length"], lit("extra"))
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = sorted(
            (
                -math.sumprod(query, vector) / math.hypot(*query) / math.hypot(*vector),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        ranked = enumerate(scored[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


@pytest.mark.parametrize("block_values", [vector_search.BLOCK_VALUES, 600])
def test_top_k_matches_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 16)
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", 23)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 16)) * rng.lognormal(0, 3, (600, 1))
    # A third of the rows differ by far less than int8 resolution, and some are exact duplicates.
    points[::3] = points[0] * (1 + rng.normal(0, 1e-3, (200, 16)))
    points[1::30] = points[1]
    rows = list(enumerate(points.tolist()))
    actual_df = find_nearest_vectors(vectors(spark, rows[::7]), vectors(spark, rows), 5)
    assert_rows_equal(actual_df, brute_force_top_k(rows[::7], rows, 5))


def test_query_blocks_are_joined_separately(spark, monkeypatch):
    block_sizes = []
    block_join = vector_search._block_join

    def spy_block_join(queries_df, *args):
        block_sizes.append(queries_df.count())
        return block_join(queries_df, *args)

    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 60)
    monkeypatch.setattr(vector_search, "_block_join", spy_block_join)
    points = np.random.default_rng(0).normal(size=(40, 3)).tolist()
    rows = [(n // 2, point) for n, point in enumerate(points)]
    actual_df = find_nearest_vectors(vectors(spark, rows), vectors(spark, rows), 2)
    assert_rows_equal(actual_df, brute_force_top_k(rows, rows, 2))
    assert sum(block_sizes) == 40 and max(block_sizes) < 30


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [1e-100, 1e-100]),
        (2, [-1e100, 0.0]),
        *[(3, [3.0, 4.0])] * 2,
    ]
    valid += [(4, [1.0]), (5, [1.0, 2.0, 3.0]), (6, [3.0, 2.0, 1.0])]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    df = vectors(spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])])
    assert_rows_equal(
        find_nearest_vectors(df, df, 5), brute_force_top_k(valid, valid, 5)
    )
    assert find_nearest_vectors(df, vectors(spark, []), 5).collect() == []
    assert find_nearest_vectors(vectors(spark, []), df, 5).collect() == []


def test_score_bounds_prune_most_candidate_pairs():
    points = np.random.default_rng(0).normal(size=(4_000, 64))
    table = pa.table({"vec_id": range(len(points)), "embedding": points.tolist()})
    queries, tile = map(vector_search._QuantizedBlock.of, (table.slice(0, 50), table))
    candidates, _ = vector_search._filter_candidate_pairs(
        queries, tile, np.full(50, -2.0), 5
    )
    assert len(candidates) < 0.01 * 50 * len(points)


def make_embedding_block(rows: list[tuple]) -> pa.Table:
    ids, embeddings = zip(*rows, strict=True)
    return pa.table({"key": range(len(rows)), "vec_id": ids, "embedding": embeddings})


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.sampled_from([[1.0, 0.0], [0.0, 2.0]])),
        min_size=1,
    ),
    st.integers(1, 3),
)
def test_duplicate_vectors_and_ids_match_brute_force(rows, k):
    actual = (
        vector_search._search(make_embedding_block(rows), make_embedding_block(rows), k)
        .drop_columns("key")
        .to_pylist()
    )
    expected = [
        (query_id, *rest) for query_id, _, *rest in brute_force_top_k(rows, rows, k)
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_prunes_excess_duplicate_vectors():
    duplicates = make_embedding_block(
        [(n // 100, [1.0, 2.0]) for n in reversed(range(5_000))]
    )
    pruned = vector_search._prune_duplicate_vectors(duplicates, 2)
    assert pruned["vec_id"].to_pylist() == [2, 2, 1, 1, 0, 0]
