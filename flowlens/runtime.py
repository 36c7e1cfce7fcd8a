"""Shared Spark utilities: checkpointing, size-limited collects and broadcasts."""

import pickle
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.sources.filesystem import ScratchFolder, literal

# Maximum row count for broadcasting a narrow table in a join.
BROADCAST_ROWS = 500_000
# Up to this size, a checkpoint is cheaper to write and read than Parquet.
SMALL_INPUT_BYTES = 32 << 20
# Input bytes per core above which a file scan has enough splits to use every core.
SPLIT_BYTES = 8 << 20
# Above this partition count, shuffle overhead outweighs the benefit of smaller tasks.
MAX_PARTITIONS = 100_000
# Maximum Arrow batch size sent to Python workers inside `small_batches`.
BATCH_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_batch_lock = threading.Lock()
_batch_users = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by `spark.checkpoint.dir`.

    Local sessions fall back to a temporary directory; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="flowlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame that is scanned repeatedly, a few columns at a time.

    Small inputs are checkpointed. Large inputs are written to Parquet to allow column pruning.
    """
    if estimate_input_bytes(rows) <= SMALL_INPUT_BYTES:
        return checkpoint(rows)
    spark = rows.sparkSession
    path = f"{ScratchFolder(spark, get_shared_folder(spark)).path}/rows"
    # Most numeric columns are high-cardinality and do not benefit from dictionary encoding.
    write_options = {
        f"parquet.enable.dictionary#{c}": False
        for c, dtype in rows.dtypes
        if dtype != "string"
    }
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(literal(path))


@contextmanager
def scratch_table(rows: DataFrame, partition_by: str) -> Iterator[str]:
    """Write `rows` to a temporary Parquet table, yield its escaped path and delete it on exit."""
    scratch_dir = ScratchFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        rows.write.partitionBy(partition_by).parquet(f"{scratch_dir.path}/rows")
        yield literal(f"{scratch_dir.path}/rows")
    finally:
        scratch_dir.remove()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's defaults suit narrow rows. With packed rows, one batch can hold most of a partition,
    and the Python worker retains that memory. The override is reference-counted, so contexts may
    overlap across threads; the last one to exit unsets the limit.
    """
    with _batch_lock:
        if (
            owns_override := spark in _batch_users
            or spark.conf.get(_BATCH_SETTING, None) is None
        ):
            spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
            _batch_users[spark] += 1
    try:
        yield
    finally:
        if owns_override:
            with _batch_lock:
                _batch_users[spark] -= 1
                if not _batch_users[spark]:
                    del _batch_users[spark]
                    spark.conf.unset(_BATCH_SETTING)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from its logical plan's leaf statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the cluster's concurrent task count."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(rows: DataFrame, key: str, store: bool = False) -> DataFrame:
    """Repartition a small input across all cores, materializing it for reuse if `store` is set.

    Large inputs already have enough file splits and are returned unchanged.
    """
    if estimate_input_bytes(rows) > SPLIT_BYTES * cores(rows.sparkSession):
        return rows
    repartitioned_df = rows.repartition(cores(rows.sparkSession), key)
    return snapshot(repartitioned_df) if store else repartitioned_df


def by_number(rows: DataFrame, column: str, n_groups: int) -> DataFrame:
    """Repartition evenly loaded groups by ID, one per partition, wrapping at `MAX_PARTITIONS`.

    Hash partitioning would cause skew, leaving some partitions empty and others with several groups.
    """
    return rows.repartitionById(min(n_groups, MAX_PARTITIONS), column)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so their stages can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if the row count exceeds `max_rows`."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `BROADCAST_ROWS` rows.

    Larger inputs are returned unchanged for a shuffle join.
    """
    table = collect_if_small(rows, BROADCAST_ROWS)
    if table is None:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(table, rows.schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class _PickleByValue:
    """Wrapper that serializes an object with its class definitions and unpickles to that object."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size to executors that may not have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
