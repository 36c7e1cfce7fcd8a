"""Tests for WARC round trips and rejection of corrupt archives."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from flowlens.llm import warc_format
from flowlens.llm.warc import build_capture_index, read_warc, write_warc
from flowlens.llm.warc_format import CorruptArchiveError, WarcRecordReader, record_bytes
from flowlens.runtime import create_local_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows_equal, to_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic page content that mimics the boundary between two records.
FAKE_RECORD_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
RECORD = record_bytes({"WARC-Type": "resource"}, b"some bytes", 6)


def read_records(data: bytes) -> list:
    return list(WarcRecordReader(io.BytesIO(data), "test"))


def test_round_trip_with_revisits(spark, tmp_path):
    long_text = generate_text(0, 400_000)
    folder = tmp_path / "odd [name] 100%"
    pages = [
        (n, f"http://example.com/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, FAKE_RECORD_PAYLOAD])
    ]
    pages += [(20, None, "é" * 50), (21, "http://example.com/a b\r\nX: é", "x" * 99)]
    pages += [(22, "", "x" * 99), (23, "", long_text)]
    duplicates = [(30, "", "é" * 50), (20, None, "é" * 50), (None, "", long_text)]
    colliding_cols = dict.fromkeys(["key", "payload"], lit(1))
    df = create_local_dataframe(spark, duplicates + pages, PAGES_SCHEMA).withColumns(
        colliding_cols
    )
    write_warc(df, str(folder), captured_at=datetime(2020, 1, 2, tzinfo=UTC))

    records_df = read_warc(spark, str(folder))
    responses_df = records_df.filter("record_type = 'response'").select(
        "page_id", "payload"
    )
    assert_rows_equal(
        responses_df, [(page_id, (html or "").encode()) for page_id, _, html in pages]
    )
    index_df = build_capture_index(records_df)
    revisits_df = index_df.filter("record_type = 'revisit'")
    revisits_df = revisits_df.select("page_id", "refers_to", "payload_bytes")
    assert_rows_equal(
        revisits_df, [(30, 20, 100), (20, 20, 100), (None, 23, len(long_text))]
    )
    headers = to_tuples(index_df.filter("page_id = 21").select("url", "date"))
    assert headers == [
        ("http://example.com/a%20b%0D%0AX:%20%C3%A9", "2020-01-02T00:00:00Z")
    ]
    for file, offset in to_tuples(index_df.select("file", "offset")):
        data = (folder / file.rpartition("/")[2]).read_bytes()
        assert gzip.decompress(data[offset:]).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(df, str(folder))


def test_empty_table(spark, tmp_path):
    write_warc(create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert build_capture_index(read_warc(spark, str(tmp_path))).collect() == []


@pytest.mark.parametrize("step", [1, 7, 4096])
def test_parsing_is_independent_of_buffer_size(monkeypatch, step):
    monkeypatch.setattr(warc_format, "READ_BYTES", step)
    monkeypatch.setattr(warc_format, "INFLATE_BYTES", step)
    actual = [(record.offset, record.payload) for record in read_records(RECORD * 3)]
    assert actual == [(n * len(RECORD), b"some bytes") for n in range(3)]


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = (
        b"WARC/1.0\r\nwarc-block-digest: sha1:%s\r\nNote: a\r\n b\r\nContent-Length: 3"
        % digest
    )
    (record,) = read_records(gzip.compress(header + b"\r\n\r\nabc\r\n\r\n"))
    assert (record.headers["note"], record.payload) == ("a b", b"abc")


def replace_in_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(RECORD).replace(old, new))


# Deliberately corrupted records, keyed by a fragment of the expected error message.
CORRUPT_RECORDS = {
    "ends inside": RECORD[:-3],
    "incorrect data check": RECORD[:-8] + bytes(4) + RECORD[-4:],
    "incorrect header": b"no gzip",
    "block does not have": replace_in_record(b"some", b"same"),
    "payload does not have": record_bytes(
        {"WARC-Payload-Digest": "sha256:00"}, b"x", 6
    ),
    "does not end": replace_in_record(b"Length: 10", b"Length: 9"),
    "Content-Length says": replace_in_record(b"Length: 10", b"Length: 11"),
    "lacks the WARC version": replace_in_record(b"WARC/1.1", b"HTTP/1.1"),
    "has no end": gzip.compress(b"WARC/1.1\r\n"),
}


@pytest.mark.parametrize("reason", CORRUPT_RECORDS)
def test_corruption_error_includes_record_offset(reason):
    with pytest.raises(CorruptArchiveError, match=f"byte {len(RECORD)}: .*{reason}"):
        read_records(RECORD + CORRUPT_RECORDS[reason])
