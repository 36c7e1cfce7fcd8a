"""A stored, labelled flow table that is loaded incrementally from a folder of CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowlens.jobs.loading import write_tables
from flowlens.operators.features import with_labels
from flowlens.operators.ordering import keep_latest
from flowlens.runtime import broadcast_if_small
from flowlens.schema import FLOW_SCHEMA
from flowlens.sources.filesystem import FileEntry
from flowlens.sources.flow_csv import FlowCsv, read_flow_files
from flowlens.sources.stored import BatchFolder, read_parquet_folders
from flowlens.sources.text_files import find_files, create_file_listing

_SCHEMAS = {
    "flows": f"source_file string, row_no bigint, {FLOW_SCHEMA}, malware int, app string",
    "quarantine": (
        "source_file string, row_no bigint, reason string, bad_column string, line_text string"
    ),
    "files": "source_file string, size bigint, modified_ms bigint",
}
_LOADED, _IDLE = "loaded", "idle"


class FlowStore:
    """Commits each run's rows, quarantined lines and file manifest atomically, so an interrupted
    run has no effect. A file's current rows come from the latest run that loaded it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._runs = BatchFolder(spark, path)

    def load(self, root: str, files: Sequence[FileEntry] | None = None) -> list[str]:
        """Load new or modified files under `root` (by size or mtime) and return their paths."""
        files = find_files(self._spark, root) if files is None else files
        join_keys = ["source_file", "size", "modified_ms"]
        changed_df = create_file_listing(self._spark, files).join(
            self.files(), join_keys, "left_anti"
        )
        changed_paths = set(changed_df.toArrow()["source_file"].to_pylist())
        pending_files = [file for file in files if file.name in changed_paths]
        if pending_files:
            parsed = read_flow_files(self._spark, root, pending_files)
            self.add(parsed, create_file_listing(self._spark, pending_files), _LOADED)
        else:
            with self._runs.commit(_IDLE):
                pass
        return sorted(changed_paths)

    def add(self, parsed: FlowCsv, files_df: DataFrame, run_name: str) -> None:
        """Commit parsed files as the next run, skipping the first row of each file."""
        tables = {
            "flows": with_labels(parsed.flows().filter("row_no > 1")),
            "quarantine": parsed.quarantine(),
            "files": files_df,
        }
        run_number = lit(self._runs.next_number)
        run_tables = {
            table: df.withColumn("loaded_in_run", run_number)
            for table, df in tables.items()
        }
        with self._runs.commit(run_name) as staging_dir:
            write_tables(self._spark, run_tables, staging_dir)

    def has_run(self, run_name: str) -> bool:
        return self._runs.find(run_name) is not None

    def files(self) -> DataFrame:
        """Return each loaded file with its size and modification time as of its latest load."""
        return keep_latest(self._all("files"), ["source_file"], ["loaded_in_run"])

    def flows(self) -> DataFrame:
        """Return the current rows, with both labels and the number of the run that loaded them."""
        return self._current("flows")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines from the current version of each file."""
        return self._current("quarantine")

    def _all(self, table: str) -> DataFrame:
        folders = [
            f"{run.folder}/{table}" for run in self._runs.batches if run.name != _IDLE
        ]
        return read_parquet_folders(
            self._spark, folders, f"{_SCHEMAS[table]}, loaded_in_run int"
        )

    def _current(self, table: str) -> DataFrame:
        join_keys = ["source_file", "loaded_in_run"]
        superseded_df = (
            self._all("files")
            .join(self.files(), join_keys, "left_anti")
            .select(*join_keys)
        )
        df = self._all(table)
        return df.join(
            broadcast_if_small(superseded_df), join_keys, "left_anti"
        ).select(*df.columns)
