"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, greatest, least

from flowlens.llm.frames import Workspace, join_aggregate


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `key` to `component`, the smallest key connected to it, omitting the roots.

    `edges` has two key columns. Neighbors are only aggregated and joined, never collected into a
    list, so a node can have any degree.
    """
    endpoints = greatest(*edges.columns).alias("key"), least(*edges.columns).alias(
        "component"
    )
    edges = edges.select(*endpoints).filter("key != component")
    while not _is_star_forest(edges := workspace.store(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(explode(array("key", "component")).alias("end"), "key")
    degrees = endpoints.groupBy("end").agg(
        expr("count(*) > 1 AND bool_or(end = key) AS is_inner")
    )
    return degrees.filter("is_inner").count() == 0


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("key").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("key", "component")
    joined = join_aggregate(edges, min_neighbors, "component", how="left")
    return joined.select("key", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return join_aggregate(edges, _min_neighbors(edges), "key").selectExpr(
        "if(component = lowest, key, component) AS key", "lowest AS component"
    )
