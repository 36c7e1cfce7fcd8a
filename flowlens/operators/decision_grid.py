"""Compute a classifier's decision boundary by predicting on a mesh grid over two features."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count_if, expr, lit

from flowlens.functions.sql import double_literal, quoted
from flowlens.operators.classes import class_labels
from flowlens.operators.neighbors.distances import EUCLIDEAN, DistanceMetric
from flowlens.operators.neighbors.index import with_neighbors
from flowlens.operators.neighbors.votes import with_prediction
from flowlens.operators.scaling import MinMax
from flowlens.operators.trees.growth import fit_tree

# Takes training data, two feature names, the label name and points; adds `prediction` to the points.
Classifier = Callable[[DataFrame, list[str], str, DataFrame], DataFrame]

MAX_POINTS = 100_000_000


def decision_grid(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    classifier: Classifier | Estimator,
    step: float = 0.01,
    padding: float = 0.5,
) -> DataFrame:
    """Fit on the first two `features` and predict each grid point `(i, j)` at `(x, y)`.

    The grid extends `padding` beyond the training data on each side, so features should be scaled.
    `classifier` is a `Classifier` or any Spark ML classifier.
    """
    axes = list(features[:2])
    points_df, n_points = build_mesh_grid(train_df, axes, step, padding)
    if n_points == 0:
        predictions_df = points_df.withColumn(
            "prediction", lit(None).cast(train_df.schema[label].dataType)
        )
    else:
        if isinstance(classifier, Estimator):
            classifier = spark_ml_classifier(classifier)
        predictions_df = classifier(train_df, axes, label, points_df)
    return predictions_df.select("point.*", "prediction")


def build_mesh_grid(
    train_df: DataFrame, axes: Sequence[str], step: float = 0.01, padding: float = 0.5
) -> tuple[DataFrame, int]:
    """Return the grid (both features and a `point` struct of `i`, `j`, `x`, `y`) and its size."""

    def get_start_and_size(low: float | None, high: float | None) -> tuple[float, int]:
        if low is None:
            return 0, 0
        return low - padding, math.ceil(((high + padding) - (low - padding)) / step)

    bounds = MinMax.fit(train_df, axes).bounds
    (x0, nx), (y0, ny) = (get_start_and_size(*bounds[name]) for name in axes)
    if nx * ny > MAX_POINTS:
        raise ValueError(
            f"a mesh of {nx} by {ny} points is too large; scale the features first"
        )
    index_exprs = f"int(id DIV {ny}) AS i", f"int(id % {ny}) AS j"
    x = f"{double_literal(x0)} + i * {double_literal(step)}"
    y = f"{double_literal(y0)} + j * {double_literal(step)}"
    feature_exprs = f"{x} AS {quoted(axes[0])}", f"{y} AS {quoted(axes[1])}"
    grid_df = train_df.sparkSession.range(nx * ny).selectExpr(*index_exprs)
    return (
        grid_df.selectExpr(
            f"struct(i, j, {x} AS x, {y} AS y) AS point", *feature_exprs
        ),
        nx * ny,
    )


def boundary_lengths(grid_df: DataFrame, group_column: str) -> DataFrame:
    """Count adjacent point pairs with different predictions per group, as `n_boundary_pairs`."""
    edges_expr = "stack(4, i, j, 0, i + 1, j, 0, i, j, 1, i, j + 1, 1) AS (i, j, axis)"
    pairs = grid_df.selectExpr(group_column, "prediction", edges_expr).groupBy(
        group_column, "i", "j", "axis"
    )
    edges_df = pairs.agg(expr("min(prediction) != max(prediction) AS differs"))
    return edges_df.groupBy(group_column).agg(
        count_if("differs").alias("n_boundary_pairs")
    )


def tree_classifier(max_depth: int | None = None) -> Classifier:
    """Create a decision tree classifier that uses exact Gini splits."""

    def classify(
        train_df: DataFrame, axes: list[str], label: str, points_df: DataFrame
    ) -> DataFrame:
        return fit_tree(train_df, axes, label, max_depth).predict(points_df)

    return classify


def neighbor_classifier(
    id_column: str,
    k: int = 1,
    metric: DistanceMetric = EUCLIDEAN,
    weighted: bool = False,
) -> Classifier:
    """Create a k-nearest neighbors classifier that breaks distance ties by lowest `id_column`."""

    def classify(
        train_df: DataFrame, axes: list[str], label: str, points_df: DataFrame
    ) -> DataFrame:
        neighbors_df = with_neighbors(
            points_df, train_df, id_column, axes, label, k, metric
        )
        return with_prediction(neighbors_df, weighted=weighted)

    return classify


def spark_ml_classifier(estimator: Estimator) -> Classifier:
    """Wrap a Spark ML estimator as a `Classifier`, handling vector assembly and label indexing."""

    def classify(
        train_df: DataFrame, axes: list[str], label: str, points_df: DataFrame
    ) -> DataFrame:
        classes = lit(class_labels(train_df, label))
        assembler = VectorAssembler(inputCols=axes, outputCol="_vector")
        columns = {
            "featuresCol": "_vector",
            "labelCol": "_class",
            "predictionCol": "_predicted",
        }
        indexed_df = train_df.withColumn(
            "_class", array_position(classes, col(label)) - 1.0
        )
        param_map = {
            estimator.getParam(name): column for name, column in columns.items()
        }
        model = estimator.fit(assembler.transform(indexed_df), param_map)
        prediction = classes[col("_predicted").cast("int")].cast(
            train_df.schema[label].dataType
        )
        return model.transform(assembler.transform(points_df)).withColumn(
            "prediction", prediction
        )

    return classify
