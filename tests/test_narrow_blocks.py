"""Tests for the compact block encoding used to scan and shuffle training rows."""

import numpy as np
import pyarrow as pa

from flowlens.operators.trees import blocks


def pack_blocks(x):
    return list(
        blocks.pack([0], np.ones((1, x.shape[1])), x, np.zeros(x.shape[1], int))
    )


def test_integer_values_use_fewer_bytes_than_doubles():
    ports = np.arange(1000.0) * 60
    (block,) = pack_blocks(np.array([ports, ports * 100, ports / 7]))
    assert len(block["x"]) == (2 + 4 + 8) * len(ports)


def test_dtype_boundary_values_round_trip(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 2)
    values = [
        0,
        65_535,
        65_536,
        1,
        -1,
        2,
        0.5,
        2**24,
        2**24 + 1,
        3,
        1e300,
        4,
        5e-324,
        5,
        0.1,
    ]
    x = np.array([values, values[::-1], range(len(values))], np.float64)
    (unpacked,) = blocks.unpack([pa.RecordBatch.from_pylist(pack_blocks(x))])
    assert np.array(unpacked.x, np.float64).tobytes() == x.tobytes()
