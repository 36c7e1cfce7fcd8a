"""DataFrame utilities for the corpus operators: row keys, text UDFs and temporary tables."""

import math
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowlens.llm.marks import with_marks
from flowlens.llm.words import chunks
from flowlens.operators.ordering import with_positions
from flowlens.runtime import MAX_PARTITIONS, configured, cores, get_shared_folder
from flowlens.sources.filesystem import ScratchFolder, literal

# Without this, a materialized table's shuffle files remain until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class KeyedTable(NamedTuple):
    """A table with a unique numeric key per row, assigned in ID order.

    `rows` contains `key` and a `row` struct of all input columns. Nesting the input columns
    prevents name collisions with columns added by an operator.
    """

    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, id_column: str, content_column: str) -> Self:
        """Assign row keys, reusing unique, non-null integer IDs to avoid shuffling the rows.

        Otherwise, generate a surrogate key for each row. Null IDs sort last, and duplicate IDs
        are ordered by a hash of `content_column`.
        """
        ids = col(id_column)
        row = F.struct("*").alias("row")
        n_rows, n_distinct_ids = df.select(count("*"), count_distinct(ids)).first()
        if n_rows == n_distinct_ids and df.select(ids).dtypes[0][1] in (
            "int",
            "bigint",
        ):
            return cls(df.select(ids.cast("bigint").alias("key"), row))
        sort_keys = {
            "no_id": ids.isNull(),
            "id": ids,
            "content": xxhash64(content_column),
        }
        sortable_df = df.select(
            row, *(column.alias(name) for name, column in sort_keys.items())
        )
        return cls(
            with_positions(sortable_df, list(sort_keys), "key").select("key", "row")
        )

    def texts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return `key` and `text`, optionally filtered to the materialized table `keys`."""
        df = self.rows if keys is None else self._marked(keys).where("mark = 1")
        return df.select("key", sanitize_text("row.text").alias("text"))

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the original rows, excluding those in the materialized table `keys`."""
        return self._marked(keys).where("mark = 0").select("row.*")

    def _marked(self, keys: DataFrame) -> DataFrame:
        return with_marks(self.rows, keys.select("key", lit(1).alias("mark")))


class Workspace:
    """Temporary tables in the shared folder that survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ScratchFolder(spark, get_shared_folder(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        return _append_parts([df], f"{self._folder.path}/{uuid.uuid4().hex}")


def materialize_sequentially(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> DataFrame:
    """Write one or more `parts` to the shared folder and return their union.

    Each part is written and its shuffle files released before the next is requested. The output
    is retained until the application ends.
    """
    return _append_parts(parts, ScratchFolder(spark, get_shared_folder(spark)).path)


def _append_parts(parts: Iterable[DataFrame], path: str) -> DataFrame:
    for df in parts:
        with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.option("parquet.enable.dictionary", False).parquet(
                path, mode="append"
            )
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in chunks of whole texts."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk["text"]) for chunk in chunks(pa.record_batch({"text": texts}))
        ]
        output = pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        )
        return output.combine_chunks()

    # Mark as nondeterministic, or Spark copies the UDF into filters on its result and runs it twice.
    return arrow_udf(process_batch, result_type).asNondeterministic()(sanitize_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, replacing existing columns with the same names."""
    temp_name = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct)
    fields = {
        field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(fields).drop(temp_name)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `keys`, allowing Spark's skew join optimization to apply.

    Spark only splits skewed partitions when both sides come directly from a shuffle. An aggregate
    is already partitioned by its keys, so a no-op expression hides that from the planner.
    """
    return df.join(
        agg_df.withColumns({k: greatest(k, k) for k in keys}), list(keys), how
    )


def choose_partition_count(
    spark: SparkSession, n_groups: int, groups_per_task: int = 1
) -> int:
    """Return a partition count for groups that are compute-heavy relative to their data size."""
    return min(max(math.ceil(n_groups / groups_per_task), cores(spark)), MAX_PARTITIONS)
