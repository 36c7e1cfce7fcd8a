"""Class labels and per-class statistics for labelled DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit

from flowlens.operators.ordering import with_positions
from flowlens.runtime import checkpoint, collect_if_small

# Cap label cardinality, since models and stratified splits hold per-class statistics in memory.
MAX_CLASSES = 10_000


def aggregate_by_class(df: DataFrame, label: str, agg_expr: Column) -> dict:
    """Collect one aggregate per class in ascending label order; strings sort by code point."""
    result = collect_if_small(
        df.groupBy(label).agg(agg_expr.alias("_value")), MAX_CLASSES
    )
    if result is None:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values, too many for a class label"
        )
    if result.column(0).null_count:
        raise ValueError(f"the label {label} is null in some rows")
    return dict(sorted(zip(*result.to_pydict().values(), strict=True)))


def class_sizes(df: DataFrame, label: str) -> dict:
    """Return the row count for each class."""
    return aggregate_by_class(df, label, count("*"))


def class_labels(df: DataFrame, label: str) -> list:
    """Return the distinct labels in ascending order."""
    return list(class_sizes(df, label))


def class_catalog(df: DataFrame, label: str) -> DataFrame:
    """Return each class with its model class index and its number of distinct source files."""
    classes_df = df.groupBy(label).agg(countDistinct("source_file").alias("n_files"))
    indexed_df = with_positions(classes_df, [label], "class_index")
    return indexed_df.select(label, col("class_index").cast("int"), "n_files")


def class_counts(df: DataFrame, label: str, weight: Column | None = None) -> DataFrame:
    """Return the class distribution: `label` as a string, `n_rows` and `share` of the total."""
    grouped = df.groupBy(col(label).cast("string").alias("label"))
    counts_df = checkpoint(
        grouped.agg(F.sum(lit(1) if weight is None else weight).alias("n_rows"))
    )
    return counts_df.withColumn(
        "share", col("n_rows") / counts_df.select(F.sum("n_rows")).scalar()
    )
