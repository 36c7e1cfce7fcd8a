"""NumPy helpers for processing Arrow batches in Spark tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.functions.sql import quoted


def feature_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack columns into an (n_features, n_points) array, mapping null to NaN and -0.0 to 0.0."""
    return (
        np.array([c.to_numpy(zero_copy_only=False) for c in columns], dtype=np.float64)
        + 0.0
    )


def iter_binary_buffers(column: pa.Array) -> Iterator[pa.Buffer]:
    """Yield a zero-copy buffer for each row; indexing the column would copy the bytes."""
    _, offsets, data = column.buffers()
    dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    if len(column):
        bounds = np.frombuffer(offsets, dtype, column.offset + len(column) + 1)[
            column.offset :
        ]
        yield from (
            data.slice(start, end - start) for start, end in pairwise(bounds.tolist())
        )


def sample_matrix(
    df: DataFrame,
    features: Sequence[str],
    sample_size: int,
    n_rows: int,
    id_column: str | None = None,
) -> np.ndarray:
    """Sample about `sample_size` of the `n_rows` rows, for choosing the dataset's split points.

    Given a unique `id_column`, sampling is hash-based and independent of partitioning.
    """
    if id_column is None:
        sample_df = df.sample(sample_size / (sample_size + n_rows), seed=0)
    else:
        sample_df = df.filter(
            f"pmod(xxhash64({quoted(id_column)}), {max(n_rows, 1)}) < {sample_size}"
        )
    cast_exprs = (
        f"double({quoted(name)}) AS x{axis}" for axis, name in enumerate(features)
    )
    return feature_matrix(sample_df.selectExpr(*cast_exprs).toArrow().columns)


def release_memory() -> None:
    """Return freed memory to the OS before or after a memory-intensive step.

    Spark reuses Python workers, and the allocators behind Arrow and NumPy both retain freed
    memory, so peak usage would otherwise accumulate across stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def pairs_to_complex(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack pairs into complex numbers, which NumPy sorts by real part, then imaginary part."""
    pairs = np.empty(np.shape(first), np.complex128)
    pairs.real, pairs.imag = first, second
    return pairs


def run_starts(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run."""
    return np.cumsum(run_lengths) - run_lengths


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        run_starts(run_lengths), run_lengths
    )
