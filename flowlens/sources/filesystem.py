"""File and directory operations on any Hadoop-compatible file system available to the session."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File or directory metadata; `modified_ms` is in milliseconds since the Unix epoch."""

    name: str
    is_folder: bool
    size: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the direct children of a directory, sorted by name."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"there is no folder {path}")
    return sorted(
        FileEntry(
            f.getPath().getName(), f.isDirectory(), f.getLen(), f.getModificationTime()
        )
        for f in filesystem.listStatus(hadoop_path)
    )


def read_first_line(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` of a file's first line, excluding the line feed."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream, buffer = filesystem.open(hadoop_path), b""
    try:
        while b"\n" not in buffer and (
            chunk := stream.readNBytes(min(4096, max_bytes - len(buffer)))
        ):
            buffer += chunk
    finally:
        stream.close()
    return buffer.partition(b"\n")[0]


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line to a new file, failing if the file already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def require_empty_folder(spark: SparkSession, path: str) -> None:
    """Fail fast on a non-empty output directory, before any expensive work starts."""
    if exists(spark, path) and list_folder(spark, path):
        raise FileExistsError(f"{path} is not empty; results are never overwritten")


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


class ScratchFolder:
    """A uniquely named temporary directory, deleted by `remove` or on application exit.

    These are the only paths that the package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._filesystem, self._located = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._located)
        self._filesystem.deleteOnExit(self._located)

    def remove(self) -> None:
        self._filesystem.delete(self._located, True)
