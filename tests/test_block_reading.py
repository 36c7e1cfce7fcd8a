"""Tests that the blocks scanned in each pass are decoded without copying."""

import numpy as np
import pyarrow as pa
import pytest

from flowlens.operators.trees import blocks
from tests.test_narrow_blocks import pack_blocks


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_block_decoding_is_zero_copy(monkeypatch, kind):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    x = np.array([np.arange(21), np.arange(21) / 3])
    batch = pa.RecordBatch.from_pylist(pack_blocks(x))
    batch = batch.set_column(batch.column_names.index("x"), "x", batch["x"].cast(kind))
    ((_, _, columns, _, _),) = blocks._decode_blocks(
        [batch.slice(0, 0), batch.slice(1, 1)]
    )
    assert np.array_equal(columns, x[:, 7:14])
    arrow_buffer = np.frombuffer(batch["x"].buffers()[2], np.uint8)
    assert all(np.shares_memory(column, arrow_buffer) for column in columns)
