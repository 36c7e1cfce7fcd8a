"""Test helpers for comparing tables and running DuckDB SQL over a data folder."""

import math
import tracemalloc
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from flowlens.sources import stored
from flowlens.sources.filesystem import rename


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, to_tuples(expected))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after table commit `number` and expect the block to raise."""
    commit_counter = count(1)

    def failing_rename(spark: SparkSession, source: str, target: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            rename(spark, source, target)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(stored, "rename", failing_rename)
        yield


def count_shuffle_records(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the Spark jobs that `func` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0, 0) if value is None else (1, value) if value == value else (2, 0)
        for value in row
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-13)
    return one == other
