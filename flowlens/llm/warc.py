"""Read and write web pages as WARC archives. Each task streams whole files."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.llm.files import create_output_dir, open_file, published_file
from flowlens.llm.frames import KeyedTable, join_aggregate
from flowlens.llm.warc_format import WarcRecordReader, record_bytes
from flowlens.runtime import broadcast_if_small, checkpoint
from flowlens.sources.filesystem import literal

# Payload bytes that a read task buffers before yielding a record batch to Spark.
BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a `response` record and its duplicates become `revisit` records. Null html is written as an
    empty payload and a null url as `about:blank`; invalid URI characters are percent-encoded.
    Duplicate rows each get a record, null ids sort last, and other columns are ignored. Empty
    input produces no files.
    """
    keyed_df = KeyedTable.of(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    ).rows.select(
        "key",
        col("row.page_id").cast("bigint").alias("page_id"),
        coalesce("row.url", lit("about:blank")).cast("binary").alias("url"),
        coalesce("row.html", lit("")).cast("binary").alias("payload"),
    )
    digests_df = keyed_df.where(length("payload") >= min_revisit_bytes)
    digests_df = checkpoint(
        digests_df.select("key", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals_df = digests_df.groupBy("digest").agg(F.min("key").alias("original"))
    revisits_df = join_aggregate(digests_df, originals_df, "digest").where(
        "key > original"
    )
    revisits_df = checkpoint(revisits_df.drop("digest"))
    records_df = keyed_df.join(broadcast_if_small(revisits_df), "key", "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_file, create_output_dir(pages_df.sparkSession, folder), date, level
    )
    records_df.withColumn("digest", sha2("payload", 256)).mapInArrow(
        write, "name string"
    ).count()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `*.warc.gz` files under `folder`, returning one row per record.

    The columns are `file`, `offset`, `record_id`, `record_type`, `date`, `url`, `page_id`,
    `refers_to_record`, `payload_digest` and `payload`; missing headers are null. Lengths and
    digests are verified, and a mismatch raises `CorruptArchiveError` with the file and offset.
    """
    files_df = spark.read.load(
        literal(folder),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    paths_df = files_df.select("_metadata.file_path")
    records_df = paths_df.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumn("page_id", col("page_id").try_cast("bigint"))


def build_capture_index(records_df: DataFrame) -> DataFrame:
    """Build an index from `read_warc` output, dropping payloads and resolving revisit records.

    `payload_bytes` is the full payload size, and `refers_to` is the `page_id` of a revisit's
    original record. Both are null for a revisit whose original is missing from the input.
    """
    payload_size = when(
        col("record_type") != "revisit", length("payload").cast("bigint")
    )
    index_df = checkpoint(
        records_df.withColumn("own_bytes", payload_size).drop("payload")
    )
    originals_df = (
        index_df.where("own_bytes IS NOT NULL")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("own_bytes").alias("payload_bytes"),
        )
    )
    revisits_df = index_df.where("own_bytes IS NULL")
    revisits_df = join_aggregate(
        revisits_df, originals_df, "refers_to_record", how="left"
    )
    non_revisits_df = index_df.where("own_bytes IS NOT NULL").withColumn(
        "payload_bytes", col("own_bytes")
    )
    return non_revisits_df.unionByName(revisits_df, allowMissingColumns=True).drop(
        "own_bytes"
    )


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    with published_file(folder, filename) as out:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                out.write(record_bytes(*_build_page_record(page, folder, date), level))
    yield pa.record_batch({"name": [filename]})


def _build_page_record(page: dict, folder: str, date: str) -> tuple[dict, bytes]:
    def make_record_id(key: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{key}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    if page["original"] is None:
        return headers, http_headers + page["payload"]
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return headers | revisit_headers, http_headers


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        with open_file(uri) as file:
            stream = pa.BufferedInputStream(file, BATCH_BYTES)
            for offset, headers, payload in WarcRecordReader(stream, uri):
                fields = {
                    column: headers.get(name)
                    for column, name in _HEADER_COLUMNS.items()
                }
                rows.append(
                    {"file": uri, "offset": offset, "payload": payload} | fields
                )
                n_bytes += len(payload) + _ROW_BYTES
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
