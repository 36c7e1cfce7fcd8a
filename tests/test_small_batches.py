"""Tests for the size limit on Arrow batches of packed rows sent to Python workers."""

from contextlib import ExitStack

from flowlens.operators.trees import cells
from flowlens.operators.trees.growth import fit_tree
from flowlens.runtime import configured, small_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_split_search_reads_partition_in_small_batches(spark, monkeypatch):
    def checked_unpack(batches, unpack=cells.unpack):
        batches = list(batches)
        if max(batch.nbytes for batch in batches) > 4 << 20:
            raise MemoryError("a batch holds most of the partition")
        return unpack(batches)

    monkeypatch.setattr(cells, "unpack", checked_unpack)
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "id AS a", "-id AS b", "int(id < 99) AS y"
    )
    assert fit_tree(df, ["a", "b"], "y").nodes.count() == 3


def test_batch_limit_applies_until_last_overlapping_context_exits(spark):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    with ExitStack() as stack:
        with small_batches(spark):
            stack.enter_context(small_batches(spark))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is not None
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == original_limit


def test_existing_session_batch_limit_is_preserved(spark):
    with configured(spark, {MAX_BATCH_BYTES_KEY: "12345"}):
        with small_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == "12345"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == "12345"
