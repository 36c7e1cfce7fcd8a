"""Pairwise Pearson correlations and redundant feature detection."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flowlens.functions.sql import quoted
from flowlens.operators.arrays import feature_matrix

COLLINEAR_THRESHOLD = 0.9

_MOMENTS_SCHEMA = (
    "i bigint, j bigint, n bigint, mean_x double, mean_y double, low_x double, low_y double, "
    "high_x double, high_y double, xx double, yy double, xy double"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `r` for every ordered column pair over the `n_rows` rows where both are non-null.

    `r` is null when undefined, i.e. with fewer than two rows or a constant column.
    """
    symmetric_pairs = (
        "inline(array_distinct(array(struct(i AS x, j AS y), struct(j AS x, i AS y))))"
    )
    names = lit(list(columns))
    name_columns = (names[col(side)].alias(f"column_{side}") for side in "xy")
    return (
        _upper_triangle(df, columns)
        .selectExpr(symmetric_pairs, "*")
        .select(*name_columns, "n_rows", "r")
    )


def find_collinear_pairs(
    df: DataFrame, features: Sequence[str], threshold: float = COLLINEAR_THRESHOLD
) -> DataFrame:
    """Return the feature pairs whose absolute correlation `abs_r` is at least `threshold`."""
    names = lit(list(features))
    is_collinear = (col("i") < col("j")) & (F.abs("r") >= threshold)
    collinear_df = _upper_triangle(df, features).filter(is_collinear)
    return collinear_df.select(
        names[col("j")].alias("later_feature"),
        names[col("i")].alias("earlier_feature"),
        F.abs("r").alias("abs_r"),
    )


def find_redundant_features(
    df: DataFrame, features: Sequence[str], threshold: float = COLLINEAR_THRESHOLD
) -> dict[str, str]:
    """Map each redundant feature to the earliest preceding feature it is collinear with.

    The preceding feature may itself be redundant.
    """
    pairs = find_collinear_pairs(df, features, threshold).collect()
    sorted_pairs = sorted(pairs, key=lambda pair: -features.index(pair.earlier_feature))
    return {pair.later_feature: pair.earlier_feature for pair in sorted_pairs}


def _upper_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and `r` for column indices `i <= j` by merging per-partition moments.

    A separate corr() aggregate for each pair would cost several divisions per row and fail on
    constant columns in ANSI mode.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(c)}) AS x{i}" for i, c in enumerate(columns))
    )
    moments_df = numeric_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    all_pairs_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "id AS i", f"explode(sequence(id, {len(columns) - 1})) AS j", "0L AS n"
    )
    pair_window = "OVER (PARTITION BY i, j)"
    mean_deltas = [
        f"mean_{v} - try_divide(sum(n * mean_{v}) {pair_window}, sum(n) {pair_window}) AS d{v}"
        for v in "xy"
    ]
    xx, yy, xy = (f"sum({a}{b} + n * d{a} * d{b})" for a, b in ("xx", "yy", "xy"))
    has_variance = "min(low_x) < max(high_x) AND min(low_y) < max(high_y)"
    return (
        moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .selectExpr("*", *mean_deltas)
        .groupBy("i", "j")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(
                f"if({has_variance}, try_divide({xy}, sqrt({xx}) * sqrt({yy})), NULL) AS r"
            ),
        )
        .withColumn("r", expr("if(i = j OR abs(r) > 1, sign(r), r)"))
    )


class _Moments(NamedTuple):
    """Pairwise statistics: entry `[i, j]` describes column j where neither i nor j is missing.

    `squares` and `products` are sums of squares and cross products centered on those rows' means.
    """

    n: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "_Moments":
        is_valid = ~np.isnan(x)
        moments = cls(*np.zeros((len(cls._fields), len(x), len(x))))
        for i, j in combinations_with_replacement(range(len(x)), 2):
            valid_rows = np.flatnonzero(is_valid[i] & is_valid[j])
            pair = np.array([x[j].take(valid_rows), x[i].take(valid_rows)])
            cells = ([i, j], [j, i])
            moments.n[cells] = len(valid_rows)
            moments.low[cells] = pair.min(axis=1, initial=np.inf)
            moments.high[cells] = pair.max(axis=1, initial=-np.inf)
            moments.mean[cells] = pair.sum(axis=1) / max(1, len(valid_rows))
            pair -= moments.mean[cells][:, None]
            moments.squares[cells] = np.square(pair).sum(axis=1)
            moments.products[cells] = (pair[0] * pair[1]).sum()
        return moments

    def merge(self, other: "_Moments") -> "_Moments":
        """Merge using Chan, Golub and LeVeque's (1979) update to avoid catastrophic cancellation."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _Moments(
            n,
            self.mean + delta * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (_Moments.of(feature_matrix(batch.columns)) for batch in batches)
    if (first := next(batch_moments, None)) is not None:
        n, *column_stats, products = reduce(_Moments.merge, batch_moments, first)
        i, j = np.triu_indices(len(n))
        xy_stats = [
            matrix[cells] for matrix in column_stats for cells in ((j, i), (i, j))
        ]
        columns = [i, j, n[i, j].astype(np.int64), *xy_stats, products[i, j]]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
        )
