"""Tests for materializing multiple holdout splits in a single scan."""

import pytest

from flowlens.operators import splits
from tests.support import to_tuples

SEEDS = (0, 7, -3)


@pytest.mark.parametrize(
    ("n_rows", "sigmas", "prefixes"),
    [(3001, 6, 8192), (3001, 6, 16), (3001, 0, 8192), (0, 6, 16)],
)
def test_materialized_flags_match_train_conditions(
    spark, monkeypatch, n_rows, sigmas, prefixes
):
    df = spark.range(n_rows).selectExpr("id AS place", "id % 2900 AS id")
    expected = to_tuples(
        df.select("place", *splits.build_train_conditions(df, "id", SEEDS)).toDF(
            *"pabc"
        )
    )
    monkeypatch.setattr(splits, "WINDOW_SIGMAS", sigmas)
    monkeypatch.setattr(splits, "WINDOW_PREFIXES", prefixes)
    holdouts_df = splits.materialize_holdouts(df, "id", SEEDS).select(
        "place", "_trains"
    )
    assert sorted((index, *flags) for index, flags in to_tuples(holdouts_df)) == sorted(
        expected
    )
