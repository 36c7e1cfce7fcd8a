"""File discovery and line readers for capture folders.

Lines have the schema `(source_file, block, text)`. `source_file` is the unescaped path relative to
the root and `block` is the byte offset of the file split containing the line. Large files are read
by multiple tasks; the lines of each block remain contiguous and in order.
"""

import io
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from flowlens.functions.paths import ALL_FILES, FilePattern
from flowlens.runtime import run_concurrently, create_local_dataframe
from flowlens.sources.filesystem import (
    FileEntry,
    read_first_line,
    list_folder,
    literal,
    to_uri,
)

LINE_SCHEMA = "source_file string, block bigint, text string"
RANGE_BYTES = 32 << 20
# Read limit for a file's first line, well above the length of any real header.
MAX_HEADER_BYTES = 1 << 20
CONCURRENT_LISTINGS = 32

_RELATIVE_URI = "substring_index(_metadata.file_path, '/', -2)"
# "+" is literal in a URI path, so escape it to prevent decoding it as a space.
_SOURCE_FILE = f"url_decode(replace({_RELATIVE_URI}, '+', '%2B')) AS source_file"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def find_files(
    spark: SparkSession, root: str, pattern: FilePattern = ALL_FILES
) -> list[FileEntry]:
    """List files matching `pattern`, including empty files, with paths relative to `root`."""
    folders = [entry.name for entry in list_folder(spark, root) if entry.is_folder]
    entries = []
    for folder_batch in batched(folders, CONCURRENT_LISTINGS):
        listings = run_concurrently(
            spark, *(partial(list_folder, spark, f"{root}/{f}") for f in folder_batch)
        )
        for folder, children in zip(folder_batch, listings, strict=True):
            entries += [
                entry._replace(name=f"{folder}/{entry.name}") for entry in children
            ]
    return [
        entry
        for entry in entries
        if not entry.is_folder and pattern.selects(entry.name)
    ]


def walk_files(spark: SparkSession, root: str) -> Iterator[FileEntry]:
    """Recursively yield all files, with paths relative to `root`."""
    for entry in list_folder(spark, root):
        if not entry.is_folder:
            yield entry
            continue
        for child in walk_files(spark, f"{root}/{entry.name}"):
            yield child._replace(name=f"{entry.name}/{child.name}")


def create_file_listing(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Create a DataFrame with the `source_file`, `size` and `modified_ms` of each file."""
    rows = [(file.name, file.size, file.modified_ms) for file in files]
    return create_local_dataframe(
        spark, rows, "source_file string, size bigint, modified_ms bigint"
    )


def is_hidden_from_spark(path: str) -> bool:
    """Check for names that Spark's file sources skip (leading "_") or cannot open (any ":")."""
    return path.startswith("_") or "/_" in path or ":" in path


def is_blank(column: str = "text") -> Column:
    """Return a predicate matching lines that are empty or contain only spaces."""
    return trim(column) == ""


def read_lines(spark: SparkSession, root: str, files: Sequence[FileEntry]) -> DataFrame:
    """Read all lines of `files`, stripping line endings and any leading byte-order mark."""
    paths = [
        literal(f"{root}/{file.name}")
        for file in files
        if not is_hidden_from_spark(file.name)
    ]
    hidden_files = [file for file in files if is_hidden_from_spark(file.name)]
    lines = create_local_dataframe(spark, [], LINE_SCHEMA)
    if paths:
        columns = _SOURCE_FILE, "_metadata.file_block_start AS block", "value AS text"
        lines = spark.read.text(paths, lineSep="\n").selectExpr(*columns)
    if hidden_files:
        lines = lines.unionByName(_read_in_ranges(spark, root, hidden_files))
    return _strip_carriage_return(lines)


def read_first_lines(
    spark: SparkSession, root: str, files: Sequence[FileEntry]
) -> DataFrame:
    """Read only the first line of each non-empty file, as `source_file` and `text`."""
    names = [file.name for file in files if file.size]
    schema = "source_file string, text string"
    try:
        FileSystem.from_uri(root_uri := _arrow_uri(spark, root))
    except (pa.ArrowException, OSError):
        # Tasks cannot access this file system through PyArrow, so read on the driver instead.
        headers = (
            read_first_line(spark, f"{root}/{name}", MAX_HEADER_BYTES) for name in names
        )
        lines = create_local_dataframe(
            spark, zip(names, map(_decode_line, headers), strict=True), schema
        )
    else:
        files_df = create_local_dataframe(spark, zip(names), "name string")
        lines = files_df.mapInArrow(partial(_read_first_line_batches, root_uri), schema)
    return _strip_carriage_return(lines)


def stream_file_listing(
    spark: SparkSession, root: str, pattern: FilePattern, max_files_per_batch: int
) -> DataFrame:
    """Stream metadata in the `create_file_listing` schema, excluding files hidden from Spark."""
    root_depth = urlparse(to_uri(spark, root)).path.rstrip("/").count("/")
    depth_expr = (
        "regexp_count(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '/')"
    )
    files_df = create_file_stream_reader(spark, max_files_per_batch).load(
        literal(root), "binaryFile", _BINARY_FILE_SCHEMA
    )
    return (
        files_df.filter(
            f"{depth_expr} = {root_depth + 2} AND NOT contains({_RELATIVE_URI}, ':')"
        )
        .selectExpr(
            _SOURCE_FILE,
            "length AS size",
            "unix_millis(modificationTime) AS modified_ms",
        )
        .filter(pattern.matches())
    )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int
) -> DataStreamReader:
    """Create a recursive file stream reader that also accepts files with old modification times."""
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def count_lines(
    spark: SparkSession, root: str, patterns: Sequence[FilePattern]
) -> DataFrame:
    """Count non-blank data lines, returning one row per pattern and matching file."""
    files = [
        file
        for file in find_files(spark, root, FilePattern(""))
        if any(pattern.selects(file.name) for pattern in patterns)
    ]
    lines = read_lines(spark, root, files).withColumn(
        "seq", monotonically_increasing_id()
    )
    non_blank = (~is_blank()).cast("bigint")
    header_count = min_by(non_blank, when(col("block") == 0, col("seq")))
    counts = lines.groupBy("source_file").agg(
        (F.sum(non_blank) - header_count).alias("n_lines")
    )
    matches = [
        (pattern.glob, file.name, *file.name.split("/"))
        for pattern in patterns
        for file in files
        if pattern.selects(file.name)
    ]
    matches_df = create_local_dataframe(
        spark,
        matches,
        "pattern string, source_file string, directory string, file_name string",
    )
    joined_df = matches_df.join(counts, "source_file", "left").fillna(0, "n_lines")
    return joined_df.select(*matches_df.columns, "n_lines")


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", to_uri(spark, folder))


def _decode_line(line: bytes) -> str:
    return line.decode("utf-8-sig", errors="replace").removesuffix("\n")


def _read_first_line_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(root_uri)

    def read_header(name: str) -> str:
        with io.BufferedReader(filesystem.open_input_file(f"{root}/{name}")) as file:
            return _decode_line(file.readline(MAX_HEADER_BYTES))

    for batch in batches:
        headers = pa.array(map(read_header, batch["name"].to_pylist()), pa.string())
        yield pa.record_batch({"source_file": batch["name"], "text": headers})


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    strip_expr = "if(endswith(text, char(13)), left(text, length(text) - 1), text)"
    return lines.withColumn("text", expr(strip_expr))


def _read_in_ranges(
    spark: SparkSession, root: str, files: Sequence[FileEntry]
) -> DataFrame:
    """Read files that Spark's file source cannot read, using one task per byte range."""
    ranges = [
        (file.name, start, start + RANGE_BYTES)
        for file in files
        for start in range(0, file.size, RANGE_BYTES)
    ]
    ranges_df = create_local_dataframe(
        spark, ranges, "name string, start bigint, stop bigint"
    )
    return ranges_df.repartition(max(1, len(ranges))).mapInArrow(
        partial(_read_range_lines, _arrow_uri(spark, root)), LINE_SCHEMA
    )


def _read_range_lines(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(root_uri)
    for name, start, stop in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with io.BufferedReader(filesystem.open_input_file(f"{root}/{name}")) as file:
            # A line belongs to the range in which it starts.
            if start:
                file.seek(start - 1)
                file.readline()
            content = file.read(max(0, stop - file.tell()))
            if content and not content.endswith(b"\n"):
                content += file.readline()
        if content:
            text = content.decode("utf-8" if start else "utf-8-sig", errors="replace")
            lines = text.removesuffix("\n").split("\n")
            yield pa.record_batch(
                {
                    "source_file": [name] * len(lines),
                    "block": [start] * len(lines),
                    "text": lines,
                }
            )
