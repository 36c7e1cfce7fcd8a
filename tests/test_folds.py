"""Tests for assigning training rows to cross-validation folds."""

from hashlib import md5

import pytest

from flowlens.jobs.cross_validation import _with_folds
from flowlens.operators import ordering


@pytest.mark.parametrize("n_rows", [0, 5, 5000])
def test_assigns_folds_in_hash_order_without_checkpointing(spark, monkeypatch, n_rows):
    monkeypatch.delattr(ordering, "checkpoint")
    folds_df = _with_folds(spark.range(n_rows).toDF("row_id"))
    shuffled = sorted(range(n_rows), key=lambda n: md5(f"0:{n}".encode()).hexdigest())
    expected = [
        (n, rank % 5 if 5 * rank < 4 * n_rows else 5) for rank, n in enumerate(shuffled)
    ]
    assert sorted(map(tuple, folds_df.select("row_id", "fold").collect())) == sorted(
        expected
    )
