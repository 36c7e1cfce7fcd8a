"""Summary statistics and histograms of numeric features. Nulls are ignored per feature."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile,
    stddev_samp,
)

from flowlens.functions.sql import quoted
from flowlens.operators.ordering import with_running_totals
from flowlens.operators.scaling import MinMax
from flowlens.runtime import run_concurrently, create_local_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Fraction of a feature's values on each side of a quartile that is ranked exactly.
BRACKET = 0.002
# A feature's sketches are merged in two stages: within at most this many groups, then across them.
SKETCH_GROUPS = 256
_TASKS_PER_GROUP = 16


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Spark's exact percentile gathers all values of a feature in one task. Instead, a sketch first
    bounds each quartile, and only the values within those bounds go through a distributed sort.
    """
    values_df = _values(df, features)
    probabilities = [
        probability + sign * BRACKET
        for probability in QUARTILES.values()
        for sign in (-1, 1)
    ]
    moments = values_df.groupBy("index").agg(avg("value"), stddev_samp("value"))
    queries = (
        _compute_quantile_summaries(values_df, probabilities, BRACKET / 2),
        moments,
    )
    summaries, moments = map(
        sorted, run_concurrently(df.sparkSession, *(q.collect for q in queries))
    )
    quartiles = _compute_exact_quartiles(values_df, summaries)
    stats_by_index = {
        index: (summary.n, mean, std, summary.low, *quartiles[index], summary.high)
        for summary, (index, mean, std) in zip(summaries, moments, strict=True)
    }
    stat_columns = ("mean", "std", "min_value", *QUARTILES, "max_value")
    empty_stats = (0, *[None] * len(stat_columns))
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, *stats_by_index.get(index, empty_stats))
            for index, name in enumerate(features)
        ],
        "feature string, n_values bigint, "
        + ", ".join(f"{name} double" for name in stat_columns),
    )


def describe_approximate(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute count, min, max and approximate quartiles within `rank_error` in a single pass."""
    placeholders_df = df.sparkSession.range(0, len(features), 1, 1).selectExpr(
        "int(id)", "NULL"
    )
    values_df = _values(df, features).union(placeholders_df)
    return _compute_quantile_summaries(
        values_df, list(QUARTILES.values()), rank_error
    ).select(
        lit(list(features))[col("index")].alias("feature"),
        col("n").alias("n_values"),
        col("low").alias("min_value"),
        *(col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)),
        col("high").alias("max_value"),
    )


def compute_histograms(
    df: DataFrame, features: Sequence[str], bins: int = 15
) -> DataFrame:
    """Count each feature's values in `bins` equal-width bins, including empty bins.

    The last bin includes its upper edge. A constant feature spans its value plus and minus 0.5.
    """
    feature_edges = []
    for index, (name, (low, high)) in enumerate(
        MinMax.fit(df, features).bounds.items()
    ):
        if low is not None:
            low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
            edges = [low + step * ((high - low) / bins) for step in range(bins)]
            feature_edges.append((index, name, [*edges, high]))
    edges_df = create_local_dataframe(
        df.sparkSession, feature_edges, "index int, feature string, edges array<double>"
    )
    joined_df = _values(df, features).join(broadcast(edges_df), "index")
    binned_df = joined_df.selectExpr(
        "index", f"{_build_bin_index_sql(0, bins)} AS bin", "1 AS n"
    )
    zero_counts_df = edges_df.selectExpr(
        "index", f"explode(sequence(0, {bins - 1}))", "0"
    )
    counts_df = (
        binned_df.union(zero_counts_df)
        .groupBy("index", "bin")
        .agg(F.sum("n").alias("n_values"))
    )
    return counts_df.join(broadcast(edges_df), "index").selectExpr(
        "feature",
        "bin",
        "edges[bin] AS lower_edge",
        "edges[bin + 1] AS upper_edge",
        "n_values",
    )


def _values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot `features` to one row per non-null `value`, with its feature's `index`."""
    casts_sql = ", ".join(f"double({quoted(name)})" for name in features)
    values_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (index, value)")
    return values_df.filter("value IS NOT NULL")


def _compute_quantile_summaries(
    values_df: DataFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Compute `n`, `low`, `high` and approximate `quantiles` for all features in one scan.

    Merging every task's sketch in a single task would be too slow. Each group of sketches is
    reduced to equally weighted points, leaving few enough points overall to rank exactly.
    """
    n_points = math.ceil(2 / rank_error)
    percentiles_sql = ", ".join(
        f"{(step + 0.5) / n_points}D" for step in range(n_points)
    )
    group_sql = f"(spark_partition_id() DIV {_TASKS_PER_GROUP}) % {SKETCH_GROUPS} AS sketch_group"
    sketches_df = (
        values_df.selectExpr("*", group_sql)
        .groupBy("index", "sketch_group")
        .agg(
            count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            expr(
                f"percentile_approx(value, array({percentiles_sql}), {2 * n_points}) AS points"
            ),
        )
    )
    points_df = sketches_df.selectExpr(
        "index", "n", "low", "high", "posexplode_outer(points)"
    )
    return points_df.groupBy("index").agg(
        expr("sum(if(pos = 0, n, 0)) AS n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        percentile("col", list(probabilities), col("n")).alias("quantiles"),
    )


def _build_bin_index_sql(start: int, stop: int) -> str:
    """Build a SQL binary search over `edges`; division could round a value into the wrong bin."""
    if stop - start == 1:
        return str(start)
    mid = (start + stop) // 2
    return f"if(value < edges[{mid}], {_build_bin_index_sql(start, mid)}, {_build_bin_index_sql(mid, stop)})"


def _compute_exact_quartiles(
    values_df: DataFrame, summaries: Sequence[Row]
) -> dict[int, list[float]]:
    offsets = accumulate((summary.n for summary in summaries), initial=0)
    quartile_positions = {
        summary["index"]: [
            (offset, probability * (summary.n - 1))
            for probability in QUARTILES.values()
        ]
        for summary, offset in zip(summaries, offsets, strict=False)
    }
    ranks = {
        offset + round_fn(position)
        for positions in quartile_positions.values()
        for offset, position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(
        values_df, {s["index"]: s.quantiles for s in summaries}, ranks
    )
    if None in values_by_rank.values():
        values_by_rank = _find_values_at_ranks(
            values_df, {s["index"]: [s.low, s.high] for s in summaries}, ranks
        )

    def interpolate(offset: int, position: float) -> float:
        lower = values_by_rank[offset + math.floor(position)]
        upper = values_by_rank[offset + math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        index: [interpolate(*pair) for pair in positions]
        for index, positions in quartile_positions.items()
    }


def _find_values_at_ranks(
    values_df: DataFrame, bounds_by_index: dict[int, list[float]], ranks: set[int]
) -> dict[int, float | None]:
    """Return the values at `ranks`, ordered by feature and value; None for those out of bounds.

    `bounds_by_index` lists pairs of interval bounds for each feature. Values between two intervals
    are aggregated into a single count row.
    """
    if not ranks:
        return {}
    bounds_df = create_local_dataframe(
        values_df.sparkSession,
        bounds_by_index.items(),
        "index int, bounds array<double>",
    )
    lower_indices = range(0, len(next(iter(bounds_by_index.values()))), 2)
    zone_sql = " + ".join(
        f"int(value >= bounds[{i}]) + int(value > bounds[{i + 1}])"
        for i in lower_indices
    )
    in_bounds_sql = " OR ".join(
        f"(value >= bounds[{i}] AND value <= bounds[{i + 1}])" for i in lower_indices
    )
    counts_df = (
        values_df.join(broadcast(bounds_df), "index")
        .selectExpr(
            "index", f"{zone_sql} AS zone", f"if({in_bounds_sql}, value, NULL) AS value"
        )
        .groupBy("index", "zone", "value")
        .count()
    )
    ranked_df = with_running_totals(
        counts_df, ["index", "zone", "value"], {"stop": "count"}
    )
    ranks_sql = ", ".join(f"{rank}L" for rank in ranks)
    matching_ranks_sql = (
        f"filter(array({ranks_sql}), rank -> rank >= stop - count AND rank < stop)"
    )
    return dict(
        ranked_df.selectExpr(f"explode({matching_ranks_sql})", "value").collect()
    )
