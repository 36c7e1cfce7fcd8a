"""Read and write tokenized documents as length-delimited binary records with offset indexes.

An output directory contains `part-N.records` and `part-N.index` files (see `record_format`) and a
Parquet `manifest`, which is written last and stores each file's global record and token offsets.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from flowlens.llm.encoding import TextEncoder
from flowlens.llm.files import file_uri, create_output_dir, open_file, published_file
from flowlens.llm.frames import choose_partition_count, sanitize_text
from flowlens.llm.record_format import INDEX_ENTRY, CorruptRecordError, RecordCodec
from flowlens.llm.words import bounds_of, chunks, run_bounds
from flowlens.operators.ordering import with_running_totals
from flowlens.runtime import checkpoint, share
from flowlens.sources.filesystem import literal, to_uri

# Approximate size in bytes of each batch of records that a read task holds in memory.
READ_BYTES = 4 << 20


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Write one record per row, sorted by `doc_id`: the token ids of `text` followed by `end_id`.

    Null or empty text produces only `end_id`, and text is never truncated. Null ids sort last. Rows
    with duplicate ids are all written, ordered by a hash of their text. Other columns are ignored,
    and empty input produces an empty manifest. `folder` must be new or empty.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    id_type = np.dtype("<u2" if max(encoder.max_id, end_id) < 1 << 16 else "<u4")
    write_partition = partial(
        _write_file,
        create_output_dir(spark, folder),
        share(spark, encoder),
        id_type,
        end_id,
    )
    # The last sort key avoids skew by letting identical rows spread across multiple files.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    files = (
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
        )
        .withColumns({"content": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "part bigint, name string, n_records bigint, n_tokens bigint",
        )
    )
    totals = {"records_so_far": "n_records", "tokens_so_far": "n_tokens"}
    with_running_totals(checkpoint(files), ["part"], totals).selectExpr(
        "name",
        "n_records",
        "n_tokens",
        "records_so_far - n_records AS first_record",
        "tokens_so_far - n_tokens AS first_token",
    ).write.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read all records as `position`, `doc_id`, `start` (global token offset) and `token_ids`.

    `token_ids` is an array, or little-endian uint32 bytes if `packed` is set.
    With a `seed`, files are assigned to tasks in random order and each file's records are read in
    random order through its index. This randomizes an epoch without shuffling records between
    executors. An invalid length or checksum raises `CorruptRecordError`.
    """
    manifest = spark.read.parquet(literal(f"{folder}/manifest"))
    shuffle_key = xxhash64("name", lit(seed or 0))
    n_tasks = choose_partition_count(spark, manifest.count())
    files = manifest.repartition(n_tasks, shuffle_key).sortWithinPartitions(shuffle_key)
    token_ids_type = "binary" if packed else "array<int>"
    return files.mapInArrow(
        partial(_read_files, to_uri(spark, folder), seed, packed),
        f"position bigint, doc_id bigint, start bigint, token_ids {token_ids_type}",
    )


def _write_file(
    folder: str,
    encoder: Broadcast,
    id_type: np.dtype,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06}"
    codec = RecordCodec()
    frame_sizes = []
    token_counts = []
    with published_file(folder, f"{name}.records") as out:
        for chunk in chain.from_iterable(map(chunks, chain([first_batch], batches))):
            encoded = encoder.value.encode(chunk["text"])
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(id_type), bounds[1:], end_id
            )
            token_counts.append(np.diff(bounds) + 1)
            sequences = np.split(ids, np.cumsum(token_counts[-1])[:-1])
            frames = codec.encode(
                list(zip(chunk["doc_id"].to_pylist(), sequences, strict=True))
            )
            frame_sizes.append(np.fromiter(map(len, frames), np.int64))
            out.write(b"".join(frames))
    columns = [
        bounds_of(np.concatenate(sizes)) for sizes in (frame_sizes, token_counts)
    ]
    index = np.rec.fromarrays(columns, dtype=INDEX_ENTRY)
    with published_file(folder, f"{name}.index") as out:
        out.write(index.tobytes())
    n_records = len(index) - 1
    n_tokens = index["tokens"][-1]
    yield pa.record_batch(
        {
            "part": [partition_id],
            "name": [name],
            "n_records": [n_records],
            "n_tokens": [n_tokens],
        }
    )


def _read_files(
    folder: str, seed: int | None, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = RecordCodec()
    for file in (file for batch in batches for file in batch.to_pylist()):
        uri = file_uri(folder, file["name"])
        with open_file(f"{uri}.index") as source:
            index = np.frombuffer(source.read(), INDEX_ENTRY)
        if len(index) != file["n_records"] + 1:
            raise CorruptRecordError(
                f"{uri}.index does not list {file['n_records']} records"
            )
        read_order = np.arange(file["n_records"])
        if seed is not None:
            np.random.default_rng([seed, file["first_record"]]).shuffle(read_order)
        cumulative_bytes = np.cumsum(np.diff(index["bytes"])[read_order])
        with open_file(f"{uri}.records") as source:
            for record_indices in np.split(
                read_order, run_bounds(cumulative_bytes // READ_BYTES)[1:-1]
            ):
                frames = list(_read_frames(source, index["bytes"], record_indices))
                doc_ids, ids = zip(*codec.decode(frames, f"{uri}.records"), strict=True)
                sizes, starts = (
                    np.fromiter(map(len, ids), np.int64),
                    index["tokens"][record_indices],
                )
                if not np.array_equal(
                    index["tokens"][record_indices + 1] - starts, sizes
                ):
                    raise CorruptRecordError(f"{uri}.index disagrees with the records")
                columns = {
                    "position": file["first_record"] + record_indices,
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": file["first_token"] + starts,
                    "token_ids": _id_column(ids, packed),
                }
                yield pa.record_batch(columns)


def _id_column(sequences: Iterable[np.ndarray], packed: bool) -> pa.Array:
    if packed:
        return pa.array([ids.astype("<u4").tobytes() for ids in sequences], pa.binary())
    return pa.array([ids.astype(np.int32) for ids in sequences], pa.list_(pa.int32()))


def _read_frames(
    source: pa.NativeFile, offsets: np.ndarray, record_indices: np.ndarray
) -> Iterator[bytes]:
    """Yield the frames at `record_indices`, coalescing consecutive records into a single read."""
    for first, end in pairwise(
        run_bounds(record_indices - np.arange(len(record_indices)))
    ):
        bounds = offsets[record_indices[first] : record_indices[end - 1] + 2].tolist()
        data = source.read_at(bounds[-1] - bounds[0], bounds[0])
        yield from (
            data[start - bounds[0] : stop - bounds[0]]
            for start, stop in pairwise(bounds)
        )
