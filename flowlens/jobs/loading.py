"""Load a folder of flow CSV files into a single labelled table with row ids."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from flowlens.operators.features import (
    cast_features,
    is_usable,
    with_drop_reason,
    with_labels,
)
from flowlens.operators.ordering import head_and_tail, with_line_positions
from flowlens.operators.shapes import training_shape
from flowlens.runtime import run_concurrently
from flowlens.schema import ADDRESS_COLUMNS
from flowlens.settings import Task
from flowlens.sources.filesystem import literal, require_empty_folder
from flowlens.sources.flow_csv import read_flow_csv, read_flow_files
from flowlens.sources.text_files import find_files, create_file_listing


@dataclass(frozen=True)
class LoadedFlows:
    """The result of a load: the stored flow table, plus labels and row counts per file."""

    table: DataFrame
    files: DataFrame

    def overview(self) -> dict[str, DataFrame]:
        """Return the summary tables included in every study."""
        return {
            "files": self.files,
            "shape": training_shape(
                self.table, ignore=("row_id", "source_file", "row_no")
            ),
            "head_tail": head_and_tail(self.table, ["row_id"]),
        }


def scan_valid_lines(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Return valid lines from the files under `root`; write the rest to `<output>/quarantine`."""
    parsed = read_flow_csv(spark, root)
    parsed.quarantine().write.parquet(f"{output}/quarantine")
    return parsed.flows()


def quarantine_bad_lines(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write and return the lines that fail schema validation, with their location and reason."""
    return write_table(read_flow_csv(spark, root).quarantine(), f"{output}/quarantine")


def load_flow_table(
    spark: SparkSession, root: str, output: str, task: Task
) -> LoadedFlows:
    """Load a task's files from `root` and write three tables under `output`.

    `flows` contains the usable rows, excluding the first row of each file, with `row_id` assigned
    in file order and addresses converted to numbers. `quarantine` contains lines that fail schema
    validation, and `unusable` contains all other dropped rows. Both record the rejection reason.
    """
    require_empty_folder(spark, output)
    files = find_files(spark, root, task.feature_set.files)
    parsed = read_flow_files(spark, root, files)
    is_first_row = col("row_no") == 1
    is_valid = ~is_first_row & is_usable(task.features)

    def write_flows() -> DataFrame:
        valid_df = (
            parsed.flows()
            .filter(is_valid)
            .select("source_file", "row_no", *task.features)
        )
        numeric_df = cast_features(
            valid_df, [name for name in task.features if name in ADDRESS_COLUMNS]
        )
        indexed_df = with_labels(with_line_positions(numeric_df))
        return write_table(
            indexed_df.select("row_id", *valid_df.columns, task.label),
            f"{output}/flows",
        )

    unusable_df = with_drop_reason(
        parsed.flows().filter(~is_valid), task.features, is_first_row
    )
    reject_tables = {"quarantine": parsed.quarantine(), "unusable": unusable_df}
    flows_df, _ = run_concurrently(
        spark, write_flows, partial(write_tables, spark, reject_tables, output)
    )

    counts_df = parsed.lines.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        count("reason").alias("n_bad"),
        count_if(isnull("reason") & is_valid).alias("n_kept"),
    )
    files_df = with_labels(create_file_listing(spark, files).select("source_file"))
    return LoadedFlows(
        flows_df, files_df.join(counts_df, "source_file", "left").fillna(0)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> None:
    """Write tables concurrently as Parquet, each to `<output>/<name>`."""
    write_tasks = (
        partial(df.write.parquet, f"{output}/{name}") for name, df in tables.items()
    )
    run_concurrently(spark, *write_tasks)
