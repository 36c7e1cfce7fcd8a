"""Stream binary files between Spark tasks and shared storage."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from flowlens.sources.filesystem import make_folder, require_empty_folder, to_uri

_BUFFER_BYTES = 1 << 20


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory, which must be empty if it exists, and return its URI for tasks."""
    require_empty_folder(spark, path)
    make_folder(spark, path)
    return to_uri(spark, path)


def file_uri(folder_uri: str, name: str) -> str:
    return f"{folder_uri.rstrip('/')}/{quote(name)}"


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _located(uri)
    return filesystem.open_input_file(path)


@contextmanager
def published_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so task retries are safe."""
    filesystem, folder = _located(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        yield out
    filesystem.move(temp_path, f"{folder}/{name}")


def _located(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
