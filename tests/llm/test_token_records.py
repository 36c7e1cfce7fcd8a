"""Tests that token files store the reference token IDs in order and that corruption is detected."""

import struct
import zlib
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowlens.llm import encoding, queries, token_records
from flowlens.llm.crc32c import Crc32c
from flowlens.llm.encoding import TextEncoder
from flowlens.llm.token_records import read_token_records, write_token_records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, configured, to_tuples

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0   　aé1.'€😀",
    "'s",
    "<|endoftext|>",
    "the",
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@cache
def both_encoders(name: str) -> tuple[TextEncoder, Tokenizer]:
    path = queries.resolve_tokenizer_path(name)
    return TextEncoder(path), Tokenizer.from_file(path)


def reference_token_ids(
    text: str | None, name: str = queries.BPE_TOKENIZER_FILE
) -> list[int]:
    return both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def bitwise_crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = (register >> 1) ^ (0x82F63B78 * (register & 1))
    return register ^ 0xFFFFFFFF


def write(spark, rows: list[tuple], folder, end_id: int = 0) -> str:
    tokenizer_path = queries.resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE)
    write_token_records(documents(spark, rows), str(folder), tokenizer_path, end_id)
    return str(folder)


@given(st.lists(st.binary(max_size=700), max_size=4))
@settings(deadline=None)
def test_crc32c_matches_bitwise_reference(messages):
    actual = Crc32c()([b"123456789", *messages]).tolist()
    assert actual == [0xE3069283, *map(bitwise_crc32c, messages)]


@pytest.mark.parametrize("name", [queries.BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoded = both_encoders(name)[0].encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_round_trip_in_order_and_shuffled(spark, tmp_path, monkeypatch, end_id):
    monkeypatch.setattr(token_records, "READ_BYTES", 300)
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 0)
    rows = [
        (-5, generate_text(0, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "copy")] * 3,
    ]
    rows += [*((n, generate_text(n, 9)) for n in range(60, 120)), (None, "last")]
    with configured(spark, NO_COALESCE_CONF):
        folder = write(spark, rows[::-1], tmp_path / "odd [name]", end_id)
    expected, start = [], 0
    for position, (doc_id, text) in enumerate(rows):
        expected.append((position, doc_id, start, [*reference_token_ids(text), end_id]))
        start += len(expected[-1][-1])
    unshuffled, shuffled, rerun = (
        to_tuples(read_token_records(spark, folder, seed)) for seed in (None, 1, 1)
    )
    assert sorted(unshuffled) == sorted(shuffled) == expected and shuffled == rerun
    assert sum(b[0] == a[0] + 1 for a, b in pairwise(shuffled)) < len(rows) / 3


def test_record_framing_and_corruption_detection(spark, tmp_path):
    def masked_crc(data: bytes) -> bytes:
        crc = bitwise_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)

    folder = write(spark, [(7, "a")], tmp_path)
    (file,) = tmp_path.glob("*.records")
    payload = struct.pack("<qBB2H", 7, 1, 2, *reference_token_ids("a"), 0)
    length = struct.pack("<Q", 14)
    frame = length + masked_crc(length) + payload + masked_crc(payload)
    assert file.read_bytes() == frame
    assert file.with_suffix(".index").read_bytes() == struct.pack("<4q", 0, 0, 30, 2)
    # Deliberately corrupt the file: alter the length, alter a token ID, and truncate it.
    for corrupted in (b"\1" + frame[1:], frame[:22] + b"\1" + frame[23:], frame[:-1]):
        file.write_bytes(corrupted)
        with pytest.raises(Exception, match="wrong length or checksum"):
            read_token_records(spark, folder).collect()


def test_empty_table(spark, tmp_path):
    assert read_token_records(spark, write(spark, [], tmp_path)).collect() == []


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*reference_token_ids(text), 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(queries.token_records(spark, sample_dir), expected)
