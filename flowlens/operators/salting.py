"""A cogroup that salts hot keys to bound task memory on skewed data."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.operators.arrays import release_memory
from flowlens.runtime import (
    BROADCAST_ROWS,
    MAX_PARTITIONS,
    broadcast_if_small,
    collect_if_small,
    cores,
)

_MIN_ROWS_PER_SALT = 20_000


def salted_cogroup(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    group_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    slice_rows: int,
    copartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply `group_fn(probe_table, lookup_table)` to the rows of each key in `probe_df`.

    The caller must bound the lookup rows per key. A key with more than `slice_rows` probe rows, or
    more than one core's share, is salted, and its lookup rows are replicated for each salt.
    `probe_df` is read more than once, so it should be persisted. If `lookup_df` is cached and
    partitioned by key, `copartition_fn` partitions the probe rows to match, so the lookup is not
    shuffled again.
    """

    def process_group(probe_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        if not probe_table.num_rows:
            return to_arrow_schema(schema).empty_table()
        release_memory()
        result = group_fn(probe_table, lookup_table)
        release_memory()
        return result

    def apply_cogroup(
        left_df: DataFrame, right_df: DataFrame, group_keys: list[str]
    ) -> DataFrame:
        return (
            left_df.groupBy(group_keys)
            .cogroup(right_df.groupBy(group_keys))
            .applyInArrow(process_group, schema)
        )

    spark, keys = probe_df.sparkSession, list(keys)
    key_counts_df = probe_df.groupBy(keys).agg(count("*").alias("_load"))
    has_hot_keys = True
    if (local_counts := collect_if_small(key_counts_df, BROADCAST_ROWS)) is not None:
        key_counts_df = broadcast(
            spark.createDataFrame(local_counts, key_counts_df.schema)
        )
        group_sizes = local_counts["_load"].to_numpy()
        slice_rows = min(
            slice_rows, max(_MIN_ROWS_PER_SALT, group_sizes.sum() // cores(spark))
        )
        has_hot_keys = group_sizes.max(initial=0) > slice_rows
    unsalted_lookup_df = lookup_df.join(
        key_counts_df.where(f"_load <= {slice_rows}"), keys, "left_semi"
    )
    if not has_hot_keys:
        return apply_cogroup(copartition_fn(probe_df), unsalted_lookup_df, keys)

    salt_counts_df = key_counts_df.select(
        *keys, expr(f"ceil(_load / {slice_rows}) AS _slices")
    )
    hot_keys_df = broadcast_if_small(salt_counts_df.where("_slices > 1"))
    unsalted_result_df = apply_cogroup(
        copartition_fn(probe_df.join(hot_keys_df, keys, "left_anti")),
        unsalted_lookup_df,
        keys,
    )
    return unsalted_result_df.unionByName(
        apply_cogroup(
            *_salt_hot_keys(probe_df, lookup_df, keys, hot_keys_df), [*keys, "_salt"]
        )
    )


def _salt_hot_keys(
    probe_df: DataFrame, lookup_df: DataFrame, keys: list[str], hot_keys_df: DataFrame
) -> list[DataFrame]:
    """Return hot-key probe rows with one `_salt` each, and lookup rows replicated per salt."""
    hashed_df = probe_df.withColumn("_salt", xxhash64(monotonically_increasing_id()))
    salted_dfs = (
        hashed_df.join(hot_keys_df, keys).withColumn("_salt", pmod("_salt", "_slices")),
        lookup_df.join(hot_keys_df, keys).withColumn(
            "_salt", expr("explode(sequence(0L, _slices - 1))")
        ),
    )
    # Set the partition count explicitly: replicas compress so well that Spark would coalesce them.
    (n_salts,) = hot_keys_df.selectExpr("coalesce(sum(_slices), 1)").first()
    n_partitions = min(4 * n_salts, MAX_PARTITIONS)
    return [
        df.drop("_slices").repartition(n_partitions, *keys, "_salt")
        for df in salted_dfs
    ]
