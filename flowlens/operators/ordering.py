"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from flowlens.runtime import (
    BROADCAST_ROWS,
    checkpoint,
    collect_if_small,
    create_local_dataframe,
)

# Up to this position, a top-k scan finds a row more cheaply than a full sort.
TOP_K_POSITIONS = 10_000
# Maximum number of lines from one file in a single window partition.
RUN_LINES = 1_000_000
# Hash keys that share a prefix of this length are numbered by the same task.
RANGE_PREFIX_DIGITS = 4


def with_positions(
    rows: DataFrame, order: Sequence[str], name: str = "row_id"
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by the columns in `order`."""
    sorted_df = _materialize_sorted_ranges(rows, order)
    partition_stats_df = sorted_df.groupBy("_slice").agg(
        count("*").alias("_n"), F.min("_seq").alias("_first")
    )
    with_offsets_df = sorted_df.join(
        _exclusive_prefix_sums(partition_stats_df, ["_slice"], ["_n"]), "_slice"
    )
    return with_offsets_df.select(
        *rows.columns, expr("_n + (_seq - _first)").alias(name)
    )


def with_line_positions(lines_df: DataFrame, name: str = "row_id") -> DataFrame:
    """Like `with_positions`, ordered by `source_file` and its line number `row_no`.

    Bucketing by line number gives ranges of bounded size, so no sampling or checkpoint is needed.
    """
    range_id = expr(f"row_no DIV {RUN_LINES}")
    return _with_positions_by_range(lines_df, ["source_file"], range_id, "row_no", name)


def with_hash_positions(rows: DataFrame, key: str, name: str = "row_id") -> DataFrame:
    """Like `with_positions`, ordered by the hexadecimal hash column `key`.

    Bucketing by hash prefix gives evenly sized ranges, so no sampling or checkpoint is needed.
    """
    # If the range id were nullable, Spark would add a null filter that recomputes the hash.
    range_id = coalesce(
        conv(substring(key, 1, RANGE_PREFIX_DIGITS), 16, 10).cast("int"), lit(-1)
    )
    return _with_positions_by_range(rows, [], range_id, key, name)


def with_running_totals(
    rows: DataFrame, order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals; `totals` maps each output column to the column to sum."""
    sorted_df = _materialize_sorted_ranges(rows, order)
    partition_sums_df = sorted_df.groupBy("_slice").agg(
        *(F.sum(c).alias(name) for name, c in totals.items())
    )
    partition_window = Window.partitionBy("_slice").orderBy("_seq")
    return (
        sorted_df.join(
            _exclusive_prefix_sums(partition_sums_df, ["_slice"], list(totals)),
            "_slice",
        )
        .withColumns(
            {
                name: col(name) + F.sum(c).over(partition_window)
                for name, c in totals.items()
            }
        )
        .drop("_slice", "_seq")
    )


def rows_at(
    rows: DataFrame, order: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at `positions` in `order`; see `lookup_by_position` for the added columns."""
    n_required = max(positions, default=-1) + 1
    if n_required > TOP_K_POSITIONS:
        return lookup_by_position(with_positions(rows, order), positions)
    return lookup_by_position(
        top_n_rows(rows, order, max(n_required, 0), "row_id"), positions
    )


def lookup_by_position(rows: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Look up rows by `row_id`, adding its one-based index in `positions` as `ordinal`."""
    positions_df = create_local_dataframe(
        rows.sparkSession, enumerate(positions, 1), "ordinal int, row_id bigint"
    )
    other_columns = [name for name in rows.columns if name != "row_id"]
    return rows.join(positions_df, "row_id").select("ordinal", "row_id", *other_columns)


def top_n_rows(
    rows: DataFrame, order: Sequence[str], n: int, name: str, descending: bool = False
) -> DataFrame:
    """Return the first `n` rows in `order` using a top-k scan, numbered from 0 in column `name`."""
    top_df = rows.orderBy(*order, ascending=not descending).limit(n)
    entries = collect_list(struct(struct(*order), struct("*").alias("row")))
    numbered_df = top_df.select(posexplode(sort_array(entries, asc=not descending)))
    return numbered_df.select("col.row.*", col("pos").cast("bigint").alias(name))


def head_and_tail(rows: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last `n` rows in `order`, with their `side` and position as `row_id`."""
    head_df = top_n_rows(rows, order, n, "_place").withColumn("side", lit("head"))
    tail_df = top_n_rows(rows, order, n, "_place", descending=True).withColumns(
        {
            "side": lit("tail"),
            "_place": rows.select(count("*")).scalar() - 1 - col("_place"),
        }
    )
    other_columns = [name for name in rows.columns if name != "row_id"]
    return head_df.unionByName(tail_df).select(
        "side", col("_place").alias("row_id"), *other_columns
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in `order`, with nulls sorted first.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))
    return (
        rows.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _with_positions_by_range(
    rows: DataFrame,
    group_columns: Sequence[str],
    range_id: Column,
    order: str,
    name: str,
) -> DataFrame:
    """Number rows by `group_columns`, then `order`; `range_id` must be non-decreasing in `order`."""
    bucketed_df = rows.withColumn("_run", range_id)
    keys = [*group_columns, "_run"]
    offsets_df = _exclusive_prefix_sums(
        bucketed_df.groupBy(keys).agg(count("*").alias("_n")), keys, ["_n"]
    )
    range_window = Window.partitionBy(keys).orderBy(order)
    with_offsets_df = bucketed_df.withColumn(
        "_in_run", row_number().over(range_window)
    ).join(offsets_df, keys)
    return with_offsets_df.select(*rows.columns, expr("_n + _in_run - 1").alias(name))


def _materialize_sorted_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort `rows`, checkpointing because Spark resamples bounds on each run."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "_slice": spark_partition_id(),
        "_seq": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_columns))


def _exclusive_prefix_sums(
    summary_df: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace `columns` with their sums over all preceding rows; broadcast the result if small."""
    local_table = collect_if_small(summary_df, BROADCAST_ROWS)
    if local_table is None:
        totals_df = with_running_totals(
            summary_df, order, {f"{name}_total": name for name in columns}
        )
        exclusive_sums = {name: col(f"{name}_total") - col(name) for name in columns}
        return totals_df.withColumns(exclusive_sums).select(*summary_df.columns)
    local_table = local_table.sort_by([(name, "ascending") for name in order])
    for name in columns:
        shifted = pa.chunked_array(
            [[0], *local_table[name].chunks], local_table[name].type
        )[: local_table.num_rows]
        local_table = local_table.set_column(
            local_table.column_names.index(name), name, pc.cumulative_sum(shifted)
        )
    return broadcast(
        summary_df.sparkSession.createDataFrame(local_table, summary_df.schema)
    )
