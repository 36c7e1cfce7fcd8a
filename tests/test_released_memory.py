"""Check that reused workers return memory freed by earlier tasks to the OS."""

import os
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.types import StructType

from flowlens.operators.salting import salted_cogroup
from flowlens.operators.trees import blocks, waves
from flowlens.operators.trees.nodes import ROOT, NodeFormat, StoppingCriteria
from flowlens.runtime import configured

# Pickle by value so that tasks can call the helpers below without importing this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def fragment_heap():
    """Return a few arrays that fragment the heap, keeping about 100 MB of freed memory resident."""
    return [np.ones(8000) for _ in range(1601)][::50]


def test_freed_memory_is_released_before_growing_subtrees():
    packed = blocks.pack(
        [0], np.ones((1, 4)), np.arange(4.0)[None], np.array([0, 0, 1, 1])
    )
    batches = iter([pa.RecordBatch.from_pylist(list(packed))])
    roots = SimpleNamespace(value=(np.array([0]), np.array([ROOT], object)))
    _live_arrays = fragment_heap()
    rss_before = get_resident_bytes()
    nodes = waves._finish_subtrees(
        roots, NodeFormat(("a",), (0, 1), pa.int32()), StoppingCriteria(), batches
    )
    assert nodes.num_rows == 3
    assert get_resident_bytes() < rss_before - (50 << 20)


def test_freed_memory_is_released_between_cogroups(spark):
    live_arrays = []

    def measure_rss(probes, _):
        rss_before = get_resident_bytes()
        live_arrays.append(fragment_heap())
        return pa.table(
            {
                "turn": [len(live_arrays)],
                "on_entry": [rss_before],
                "on_exit": [get_resident_bytes()],
            }
        )

    dfs = [spark.range(2).coalesce(1) for _ in range(2)]
    schema = StructType.fromDDL("turn bigint, on_entry bigint, on_exit bigint")
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        first, second = sorted(
            salted_cogroup(*dfs, ["id"], measure_rss, schema, 10).collect()
        )
    assert second.turn == 2 and second.on_entry < first.on_exit - (50 << 20)
