"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to a staging folder and committed with an atomic rename. The folder name
records the batch name, which makes retries idempotent. Files are never overwritten or deleted.
Like a streaming checkpoint, a table requires a single writer and a file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flowlens.runtime import (
    broadcast_if_small,
    collect_if_small,
    create_local_dataframe,
)
from flowlens.sources.filesystem import (
    exists,
    read_first_line,
    list_folder,
    literal,
    make_folder,
    rename,
    write_line,
)

MAX_LISTED_BUCKETS = 100_000
_MAX_INDEX_BYTES = 1 << 26


class CommittedBatch(NamedTuple):
    """A committed batch; `number` is its 1-based commit sequence number."""

    number: int
    name: str
    folder: str


class BatchFolder:
    """The committed batches under a folder, listed once at construction time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        entries = list_folder(spark, path) if exists(spark, path) else []
        matches = (re.fullmatch(r"(\d+)-(.+)", entry.name) for entry in entries)
        self.batches = sorted(
            CommittedBatch(int(m[1]), m[2], f"{path}/{m[0]}") for m in matches if m
        )

    @property
    def next_number(self) -> int:
        return self.batches[-1].number + 1 if self.batches else 1

    def find(self, name: str) -> CommittedBatch | None:
        return next((batch for batch in self.batches if batch.name == name), None)

    @contextmanager
    def commit(self, name: str) -> Iterator[str]:
        """Yield a staging folder and commit it if the block exits without an error."""
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        make_folder(self.spark, staging_dir)
        yield staging_dir
        batch = CommittedBatch(
            self.next_number, name, f"{self.path}/{self.next_number:08d}-{name}"
        )
        rename(self.spark, staging_dir, batch.folder)
        self.batches.append(batch)


def get_or_init_setting(
    spark: SparkSession, path: str, name: str, choose: Callable[[], int]
) -> int:
    """Return an immutable table setting, persisting the result of `choose` on first access."""
    folder = f"{path}/_settings/{name}"
    if not exists(spark, folder) or not list_folder(spark, folder):
        make_folder(spark, f"{folder}/{choose()}")
    return int(list_folder(spark, folder)[0].name)


def read_parquet_folders(
    spark: SparkSession, folders: Collection[str], schema: str
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(literal, folders))


class AppendTable:
    """An append-only table that writes each named batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._folder = BatchFolder(spark, path)
        self._schema = schema

    def has(self, name: str) -> bool:
        return self._folder.find(name) is not None

    def append(self, df: DataFrame, name: str) -> None:
        if not self.has(name):
            with self._folder.commit(name) as staging_dir:
                df.write.parquet(f"{staging_dir}/rows")

    def read(self) -> DataFrame:
        folders = [f"{batch.folder}/rows" for batch in self._folder.batches]
        return read_parquet_folders(self._folder.spark, folders, self._schema)


class MergeTable:
    """A copy-on-write table partitioned by bucket; a batch rewrites only the affected buckets.

    `bucket` is an integer expression over the key columns, so a key always maps to the same bucket.
    Each batch stores an index of all bucket locations, so only the latest index is read on open.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column):
        self._folder = BatchFolder(spark, path)
        self._schema = schema
        self.bucket = bucket
        self._current: dict[int, int] = {}
        for batch in self._folder.batches[-1:]:
            index_json = read_first_line(
                spark, f"{batch.folder}/buckets.json", _MAX_INDEX_BYTES
            )
            self._current = dict(json.loads(index_json))

    def has(self, name: str) -> bool:
        return self._folder.find(name) is not None

    def buckets_of(self, name: str) -> set[int]:
        """Return the buckets rewritten by a committed batch."""
        return self._buckets_in(self._folder.find(name).folder)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the given buckets."""
        selected_buckets = (
            self._current.keys() if buckets is None else self._current.keys() & buckets
        )
        batch_folders = {batch.number: batch.folder for batch in self._folder.batches}
        folders = [
            f"{batch_folders[self._current[b]]}/rows/bucket={b}"
            for b in selected_buckets
        ]
        return read_parquet_folders(self._folder.spark, folders, self._schema)

    def merge(
        self,
        source_df: DataFrame,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        buckets: Collection[int] | None = None,
        key: str | None = None,
    ) -> None:
        """Upsert a named batch once; `merge_fn` reduces existing and new rows to one row per key.

        Pass all affected `buckets`, if known, to avoid an extra scan. If a `key` column is given,
        existing rows with no matching key in the batch are copied without a shuffle.
        """
        if self.has(name):
            return
        if buckets is None:
            affected = collect_if_small(
                source_df.select(self.bucket).distinct(), MAX_LISTED_BUCKETS
            )
            buckets = None if affected is None else affected.column(0).to_pylist()
        target_df = self.read(buckets)
        if key is None:
            self.replace(merge_fn(target_df.unionByName(source_df)), name)
            return
        join_condition = col(key).eqNullSafe(col("_key"))
        matched_keys = source_df.select(col(key).alias("_key")).join(
            target_df, join_condition, "left_semi"
        )
        join_keys = broadcast_if_small(matched_keys)
        merged_df = merge_fn(
            target_df.join(join_keys, join_condition, "left_semi").unionByName(
                source_df
            )
        )
        self.replace(
            merged_df, name, kept=target_df.join(join_keys, join_condition, "left_anti")
        )

    def replace(self, df: DataFrame, name: str, kept: DataFrame | None = None) -> None:
        """Replace the buckets present in `df`, unless batch `name` is already committed.

        `kept` holds existing rows to retain. They are already grouped by bucket and skip the shuffle.
        """
        if self.has(name):
            return
        with self._folder.commit(name) as staging_dir:
            bucketed_df = df.withColumn("bucket", self.bucket).hint(
                "rebalance", "bucket"
            )
            if kept is not None:
                bucketed_df = bucketed_df.unionByName(
                    kept.withColumn("bucket", self.bucket)
                )
            bucketed_df.write.partitionBy("bucket").parquet(f"{staging_dir}/rows")
            index_updates = dict.fromkeys(
                self._buckets_in(staging_dir), self._folder.next_number
            )
            index_json = json.dumps(list((self._current | index_updates).items()))
            write_line(self._folder.spark, f"{staging_dir}/buckets.json", index_json)
        self._current |= index_updates

    def superseded_folders(self) -> list[str]:
        """Return bucket folders replaced by newer batches, which a retention job may delete."""
        return sorted(
            f"{batch.folder}/rows/bucket={bucket}"
            for batch in self._folder.batches
            for bucket in self._buckets_in(batch.folder)
            if self._current[bucket] != batch.number
        )

    def _buckets_in(self, folder: str) -> set[int]:
        names = (
            entry.name for entry in list_folder(self._folder.spark, f"{folder}/rows")
        )
        return {
            int(name.removeprefix("bucket="))
            for name in names
            if name.startswith("bucket=")
        }
