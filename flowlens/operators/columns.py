"""Column selection and union-by-name helpers."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowlens.functions.sql import quoted


def select_features(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select `columns` in schema order, ignoring unknown names."""
    return df.select(*(quoted(name) for name in df.columns if name in columns))


def get_features_and_label(
    df: DataFrame, ignore: Collection[str] = ()
) -> tuple[list[str], str]:
    """Return the feature and label column names; the label is the last column not in `ignore`."""
    *features, label = (name for name in df.columns if name not in ignore)
    return features, label


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Like `union_all`, but prepend `tag_column` with the name of each row's source DataFrame."""
    return union_all(
        [df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()]
    )
