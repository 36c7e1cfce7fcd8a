"""Compare nearest-neighbour results with and without feature scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.operators.columns import union_tagged
from flowlens.operators.neighbors.index import explode_neighbors, with_neighbors
from flowlens.operators.scaling import MinMax
from flowlens.runtime import run_concurrently


def scaling_effect(
    queries: DataFrame,
    train: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Return each query's neighbours on raw and min-max scaled features, with each list's rank."""
    queries, train = (df.select(id_column, *features) for df in (queries, train))

    def find_pairs(queries: DataFrame, train: DataFrame) -> DataFrame:
        results = with_neighbors(queries, train, id_column, features, id_column, k)
        return explode_neighbors(results, id_column)

    def find_scaled_pairs() -> DataFrame:
        scaler = MinMax.fit(train, features)
        return find_pairs(scaler.scale(queries), scaler.scale(train))

    raw, scaled = run_concurrently(
        train.sparkSession, lambda: find_pairs(queries, train), find_scaled_pairs
    )
    return (
        union_tagged({"raw": raw, "scaled": scaled}, "list")
        .groupBy("query_id", "neighbor_id")
        .agg(
            expr("min(neighbor_rank) FILTER (WHERE list = 'raw') AS raw_rank"),
            expr("min(neighbor_rank) FILTER (WHERE list = 'scaled') AS scaled_rank"),
        )
    )
