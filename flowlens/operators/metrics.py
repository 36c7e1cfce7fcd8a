"""Classification metrics for DataFrames with a true label column and a `prediction` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from flowlens.schema import MALWARE


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 where `denominator` is 0."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")


def accuracy(predictions: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count `n_test`, correct predictions `n_correct` and `accuracy` per group."""
    counts = predictions.groupBy(*by).agg(
        count("*").alias("n_test"),
        count_if(col(label) == col("prediction")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", safe_divide("n_correct", "n_test"))


def accuracy_summary(runs: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation, min and max of `accuracy` across runs."""
    return runs.agg(
        avg("accuracy").alias("mean_accuracy"),
        stddev_pop("accuracy").alias("std_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    )


def binary_scores(
    predictions: DataFrame,
    label: str,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    positive_label: object = MALWARE,
) -> DataFrame:
    """Compute `tn`, `fp`, `fn`, `tp`, `accuracy`, `recall` and `precision` per group.

    Groups listed in `groups` are included even if they have no predictions.
    """
    outcomes = predictions.select(
        *by,
        (col(label) == positive_label).alias("actual"),
        col("prediction").eqNullSafe(positive_label).alias("flagged"),
    )
    if groups is not None:
        outcomes = outcomes.unionByName(groups, allowMissingColumns=True)
    counts = outcomes.groupBy(*by).agg(
        expr("count_if(NOT actual AND NOT flagged) AS tn"),
        expr("count_if(NOT actual AND flagged) AS fp"),
        expr("count_if(actual AND NOT flagged) AS fn"),
        expr("count_if(actual AND flagged) AS tp"),
    )
    return counts.withColumns(
        {
            "accuracy": safe_divide("tp + tn", "tn + fp + fn + tp"),
            "recall": safe_divide("tp", "tp + fn"),
            "precision": safe_divide("tp", "tp + fp"),
        }
    )


def contingency_table(
    df: DataFrame, axes: Mapping[str, Sequence], count_col: str
) -> DataFrame:
    """Count rows for every combination of the column values in `axes`, including zero counts."""
    dtypes = dict(df.dtypes)
    grid = df.sparkSession.range(0, 1, 1, 1)
    for column, values in axes.items():
        values_array = lit(list(values)).cast(f"array<{dtypes[column]}>")
        grid = grid.withColumn(column, explode(values_array))
        df = df.filter(col(column).isin(list(values)))
    ones = df.select(*axes, lit(1).alias(count_col))
    zeros = grid.select(*axes, lit(0))
    return ones.union(zeros).groupBy(*axes).agg(F.sum(count_col).alias(count_col))


def confusion_matrix(
    predictions: DataFrame, label: str, classes: Sequence
) -> DataFrame:
    """Compute `n_rows` for each (`actual`, `predicted`) pair of `classes`, including zeros."""
    pairs = predictions.select(
        col(label).alias("actual"), col("prediction").alias("predicted")
    )
    return contingency_table(pairs, {"actual": classes, "predicted": classes}, "n_rows")


def class_scores(predictions: DataFrame, train: DataFrame, label: str) -> DataFrame:
    """Compute `n_train` (training rows), `tp`, `fp`, `fn`, `recall` and `precision` per class."""

    def make_outcome(column: str, kind: Column | str) -> Column:
        return struct(col(column).alias(label), lit(kind).alias("kind"))

    is_correct = col(label) == col("prediction")
    outcomes = when(is_correct, array(make_outcome(label, "tp"))).otherwise(
        array(make_outcome(label, "fn"), make_outcome("prediction", "fp"))
    )
    tagged_df = predictions.select(inline(outcomes)).union(
        train.select(label, lit("n_train"))
    )
    counts = tagged_df.groupBy(label).agg(
        *(
            count_if(col("kind") == kind).alias(kind)
            for kind in ("n_train", "tp", "fp", "fn")
        )
    )
    return counts.withColumns(
        {
            "recall": safe_divide("tp", "tp + fn"),
            "precision": safe_divide("tp", "tp + fp"),
        }
    )
