"""Convert flow records into numeric features and labels for model training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from flowlens.functions.addresses import address_number_sql, valid_address_sql
from flowlens.functions.paths import (
    ALL_FILES,
    TCP_FILES,
    FilePattern,
    app_from_path,
    malware_from_path,
)
from flowlens.functions.sql import finite, quoted
from flowlens.runtime import broadcast_if_small, snapshot, repartition_if_small
from flowlens.schema import ADDRESS_COLUMNS, FLOW_COLUMNS, MEASURE_COLUMNS

FILE_ORDER = ("source_file", "row_no", "flow_id")


@dataclass(frozen=True)
class FeatureSet:
    """The capture files and feature columns used to train a model."""

    name: str
    files: FilePattern
    features: tuple[str, ...]


ALL_MEASURES = FeatureSet("malware", ALL_FILES, MEASURE_COLUMNS)
TCP_FEATURES = FeatureSet("tcp", TCP_FILES, FLOW_COLUMNS)


def with_labels(df: DataFrame) -> DataFrame:
    """Add the `malware` and `app` labels, derived from the `source_file` path."""
    return df.withColumns({"malware": malware_from_path(), "app": app_from_path()})


def skip_first_rows(flows: DataFrame) -> DataFrame:
    """Drop each file's first row, using an anti join to avoid shuffling a file into one task."""
    return flows.join(_first_rows(flows), "flow_id", "left_anti")


def is_usable(features: Sequence[str]) -> Column:
    """Return a predicate that all measures in `features` are finite and all addresses valid."""
    return expr(" AND ".join(map(_usable_sql, features)) or "true")


def cast_features(usable_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast `features` to double. All rows must already satisfy `is_usable`."""
    return _replace_columns(usable_df, {name: _number_sql(name) for name in features})


def try_cast_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast `features` to double, replacing invalid values with null."""
    cast_exprs = {
        name: f"if({_usable_sql(name)}, {_number_sql(name)}, NULL)" for name in features
    }
    return _replace_columns(df, cast_exprs)


def with_drop_reason(
    df: DataFrame, features: Sequence[str], is_first: Column
) -> DataFrame:
    """Add `reason` ('first_row', 'address', 'measure', or null if usable) and `bad_column`."""
    when_clauses = " ".join(
        f"WHEN NOT {_usable_sql(name)} THEN '{name}'" for name in features
    )
    reason = (
        when(is_first, "first_row")
        .when(col("bad_column").isin(*ADDRESS_COLUMNS), "address")
        .when(col("bad_column").isNotNull(), "measure")
    )
    bad_column = when(~is_first, expr(f"CASE {when_clauses} END"))
    return df.withColumn("bad_column", bad_column).withColumn("reason", reason)


def build_feature_table(flows: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Return a feature set's usable archived flows, with features as doubles and both labels."""
    usable_df = _candidates(flows, feature_set).filter(is_usable(feature_set.features))
    return with_labels(cast_features(usable_df, feature_set.features))


def materialize_feature_table(
    flows: DataFrame,
    feature_set: FeatureSet,
    columns: Sequence[str],
    *extra_cols: Column,
) -> DataFrame:
    """Materialize the selected `columns` of `build_feature_table`, plus `extra_cols`, for reuse.

    Rows are flagged here and filtered on read. Otherwise Spark would push the filter down to the
    scan, parsing each address a second time with parallelism limited to the file's row group count.
    """
    selected = [name for name in feature_set.features if name in columns]
    df = try_cast_features(with_labels(_candidates(flows, feature_set)), selected)
    checks = (
        f"{c} IS NOT NULL" if c in selected else _usable_sql(c)
        for c in feature_set.features
    )
    flagged_df = df.select(
        *columns, *extra_cols, expr(f"{' AND '.join(checks)} AS _usable")
    )
    return snapshot(flagged_df).filter("_usable").drop("_usable")


def build_profile_table(flows: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Like `build_feature_table`, but set invalid values to null instead of dropping the row."""
    return with_labels(
        try_cast_features(_candidates(flows, feature_set), feature_set.features)
    )


def get_dropped_flows(flows: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Return the flows that `build_feature_table` drops from matching files, with the reason."""
    selected_df = flows.filter(feature_set.files.matches())
    first_rows = _first_rows(flows).withColumn("_first", lit(True))
    flagged_df = selected_df.join(first_rows, "flow_id", "left")
    reasons_df = with_drop_reason(
        flagged_df, feature_set.features, col("_first").isNotNull()
    )
    return reasons_df.filter("reason IS NOT NULL").drop("_first")


def _candidates(flows: DataFrame, feature_set: FeatureSet) -> DataFrame:
    return repartition_if_small(
        skip_first_rows(flows).filter(feature_set.files.matches()), "flow_id"
    )


def _first_rows(flows: DataFrame) -> DataFrame:
    """Return the `flow_id` of each file's first row, ordered by `row_no` and then `flow_id`."""
    # Taking the min of a struct would sort every row; two hash aggregates are cheaper.
    min_rows = broadcast_if_small(
        flows.groupBy("source_file").agg(F.min("row_no").alias("row_no"))
    )
    tied_rows = flows.join(min_rows, ["source_file", "row_no"], "left_semi")
    first_rows = tied_rows.groupBy("source_file").agg(F.min("flow_id").alias("flow_id"))
    return broadcast_if_small(first_rows.select("flow_id"))


def _usable_sql(name: str) -> str:
    return valid_address_sql(name) if name in ADDRESS_COLUMNS else finite(quoted(name))


def _number_sql(name: str) -> str:
    return (
        address_number_sql(name)
        if name in ADDRESS_COLUMNS
        else f"double({quoted(name)})"
    )


def _replace_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{exprs.get(c, quoted(c))} AS {quoted(c)}" for c in df.columns)
    )
