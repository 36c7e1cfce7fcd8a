"""Streaming ingestion of flow CSV files from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.paths import ALL_FILES
from flowlens.jobs.flow_store import FlowStore
from flowlens.operators.columns import union_all
from flowlens.sources.filesystem import FileEntry
from flowlens.sources.flow_csv import read_flow_files
from flowlens.sources.text_files import (
    stream_file_listing,
    find_files,
    is_hidden_from_spark,
    create_file_listing,
)
from flowlens.streaming.common import AVAILABLE_NOW, StreamOptions, start


def ingest_folder(
    spark: SparkSession,
    root: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    max_files_per_batch: int = 1000,
) -> StreamingQuery:
    """Parse, label and append new files under `root` to a table. Files must arrive fully written.

    Malformed lines are quarantined and never fail the stream. On every trigger, the same writer
    also polls for files that Spark's file source skips, such as '_x.csv'.
    """
    store = open_ingested_store(spark, output_dir)
    seen_files = set()

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        hidden_files = {
            file for file in find_files(spark, root) if is_hidden_from_spark(file.name)
        }
        if new_hidden_files := sorted(hidden_files - seen_files):
            store.load(root, new_hidden_files)
            seen_files.update(new_hidden_files)
        if files := [
            FileEntry(path, False, size, mtime)
            for path, size, mtime in batch_df.collect()
        ]:
            store.add(
                read_flow_files(spark, root, files),
                create_file_listing(spark, files),
                batch_name,
            )

    # The heartbeat source forces a micro-batch on every trigger; its rows are all filtered out.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    file_stream = stream_file_listing(spark, root, ALL_FILES, max_files_per_batch)
    stream = union_all([file_stream, heartbeat.filter("value < 0").select()])
    return start(
        stream, append_batch, store.has_run, output_dir, options, has_state=False
    )


def open_ingested_store(spark: SparkSession, output_dir: str) -> FlowStore:
    """Open the flow store written by `ingest_folder`."""
    return FlowStore(spark, f"{output_dir}/table")
