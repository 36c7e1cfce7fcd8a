"""Tests for column profiles, correlations and classification metrics."""

import numpy as np
import pandas as pd
import pytest

from flowlens.operators import correlation, metrics, profile
from flowlens.runtime import create_local_dataframe
from tests.support import assert_rows_equal, configured, to_tuples


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (1, 3, None, 9),
        (2, 3, None, None),
        (3, None, None, None),
        (10, None, None, None),
    ]
    return create_local_dataframe(
        spark, rows, "x int, constant int, absent double, single int"
    )


def test_quartiles_are_interpolated(small):
    expected = [
        ("x", 4, 4, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10),
        ("constant", 2, 3, 0, 3, 3, 3, 3, 3),
        ("absent", 0, *[None] * 7),
        ("single", 1, 9, None, 9, 9, 9, 9, 9),
    ]
    assert_rows_equal(profile.describe(small, small.columns), expected)


def test_quartiles_are_exact_despite_sketch_error(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"tail": rng.lognormal(0, 4, 30_002), "port": rng.choice([80, 443.0], 30_002)}
    )
    expected = [(name, *stats) for name, stats in pdf.describe().items()]
    assert_rows_equal(
        profile.describe(spark.createDataFrame(pdf).repartition(7), list(pdf)), expected
    )


def test_sketches_of_skewed_partitions_merge_without_coalesce(spark, capsys):
    df = spark.range(0, 200_000, 1, 40).where("id < 50000 OR id % 7 = 0")
    values = [value for (value,) in to_tuples(df)]
    summary_df = profile.describe_approximate(df, ["id"])
    ((_, count, min_value, *quartiles, max_value),) = summary_df.collect()
    assert (count, min_value, max_value) == (len(values), 0, max(values))
    assert np.searchsorted(values, quartiles) / count == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )
    summary_df.explain()
    assert "Coalesce" not in capsys.readouterr().out


def test_histograms_match_numpy(spark, small):
    expected = []
    for name, values in {"x": [1, 2, 3, 10], "constant": [3, 3], "single": [9]}.items():
        counts, edges = np.histogram(values, 15)
        expected += [(name, i, edges[i], edges[i + 1], counts[i]) for i in range(15)]
    assert_rows_equal(profile.compute_histograms(small, small.columns), expected)


def test_value_on_bin_edge_is_assigned_to_upper_bin(spark):
    edges = [0.1 + i * ((0.7 - 0.1) / 15) for i in range(15)] + [0.7]
    histogram_df = profile.compute_histograms(
        create_local_dataframe(spark, zip(edges), "x double"), ["x"]
    ).orderBy("bin")
    assert [row[-1] for row in to_tuples(histogram_df)] == [1] * 14 + [2]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(900, 3)).cumsum(axis=1) + [0, 1e6, 0], columns=list("abc")
    )
    pdf = pdf.assign(flat=0.1, huge=pdf.a * 1e38).mask(rng.random((900, 5)) < 0.3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual = to_tuples(
            correlation.correlation_matrix(spark.createDataFrame(pdf), list(pdf))
        )
    assert len(actual) == 25
    for x, y, n_rows, corr in actual:
        assert n_rows == (pdf[x].notna() & pdf[y].notna()).sum()
        assert corr == (
            None if "flat" in (x, y) else pytest.approx(pdf[x].corr(pdf[y]), rel=1e-9)
        )


def test_feature_correlated_with_redundant_feature_is_also_redundant(spark):
    rows = [(1, 2, 1, 5), (1, 0, -1, 5), (-1, 0, 1, 5), (-1, -2, -1, 5)]
    df = create_local_dataframe(spark, rows, "a int, b int, c int, d int")
    assert correlation.find_redundant_features(df, df.columns, 0.7) == {
        "b": "a",
        "c": "b",
    }


def test_binary_scores(spark):
    pairs = [(1, 1)] * 6 + [(0, 0)] * 9 + [(0, 1)] * 2 + [(1, 0)] * 3
    scores_df = metrics.binary_scores(
        create_local_dataframe(spark, pairs, "y int, prediction int"), "y"
    )
    assert_rows_equal(scores_df, [(9, 2, 3, 6, 15 / 20, 6 / 9, 6 / 8)])


def test_empty_confusion_cells_and_zero_denominators_return_zero(spark):
    scored_df = create_local_dataframe(
        spark, [(0, 0), (1, 0), (2, 0)], "y int, prediction int"
    )
    expected_cells = [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 0)]
    assert_rows_equal(metrics.confusion_matrix(scored_df, "y", [0, 1]), expected_cells)
    assert_rows_equal(
        metrics.binary_scores(scored_df.where("y = 0"), "y"), [(1, 0, 0, 0, 1, 0, 0)]
    )


def test_accuracy_summary_uses_population_stddev(spark):
    runs_df = create_local_dataframe(spark, [(0.8,), (0.9,), (1.0,)], "accuracy double")
    assert_rows_equal(
        metrics.accuracy_summary(runs_df), [(0.9, (0.02 / 3) ** 0.5, 0.8, 1.0)]
    )
