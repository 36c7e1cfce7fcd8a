"""Shared utilities for streaming jobs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.runtime import checkpoint, configured
from flowlens.sources.text_files import create_file_stream_reader

# Duplicates can arrive arbitrarily late, so report IDs never expire. Keep them on disk, off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """`interval` sets a processing-time trigger, such as '1 minute'; without it, a job processes
    the available data and stops. `state_partitions` is fixed when a job first starts.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, regardless of file age."""
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate by `report_id`. No watermark is set, as it would drop late reports.

    Spark shuffles every duplicate to the task that holds the report's state, so each Arrow batch
    is deduplicated first to reduce shuffle volume.
    """
    return reports.mapInArrow(
        _deduplicate_within_batches, reports.schema
    ).dropDuplicates(["report_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["report_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    is_committed: Callable[[str], bool],
    output_dir: str,
    options: StreamOptions,
    has_state: bool = True,
) -> StreamingQuery:
    """Start a query that calls `write_batch(df, name)` for each uncommitted micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_state:
            # Spark updates and commits state as rows are read, so materialize the whole batch once.
            batch_df = checkpoint(batch_df)
        if not is_committed(batch_name := f"batch-{batch_id}"):
            write_batch(batch_df, batch_name)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # A query copies the session config on start, so the caller's settings can be restored afterwards.
    with configured(stream.sparkSession, settings):
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
