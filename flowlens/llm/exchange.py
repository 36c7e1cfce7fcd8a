"""Shuffle and group large numbers of small records without the overhead of a Spark row each.

A corpus has about as many window fingerprints as words. Tasks pack each bucket's records into a
compressed blob (the `parcel` column), and Spark shuffles and groups the blobs.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from flowlens.llm.frames import Workspace, choose_partition_count
from flowlens.llm.words import run_bounds

PACKED_RECORDS_SCHEMA = "bucket int, parcel binary"
# Maximum number of blobs that one batch of records is split into.
FAN_OUT = 2_048
BUCKETS_PER_TASK = 8


class RecordExchange(NamedTuple):
    """Shuffle for NumPy records of dtype `record`, which must have `bucket` and `key` fields."""

    record: np.dtype
    n_buckets: int

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes uniformly to buckets using their upper 32 bits."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.n_buckets)) >> np.uint64(32)

    def pack(self, records: np.ndarray) -> pa.Table:
        """Serialize records into `PACKED_RECORDS_SCHEMA` rows for `gather`."""
        return self._packed(records, self._strides()[0])

    def gather(
        self,
        packed: DataFrame,
        reducer: Callable[[np.ndarray], pa.Table],
        schema: str,
        workspace: Workspace,
    ) -> DataFrame:
        """Group the records by bucket and apply `reducer` to each group.

        With more than `FAN_OUT` buckets, each blob would hold only a few records. Records are then
        packed by bucket range, and extra shuffle passes split each range in bucket-sized groups.
        """
        for stride, next_stride in pairwise(self._strides()):
            salted_bucket = col("bucket") * stride + pmod(
                xxhash64("parcel"), lit(stride)
            )
            salted = workspace.store(packed).withColumn(
                "bucket", salted_bucket.cast("int")
            )
            packed = self._grouped(salted).applyInArrow(
                self._repacker(next_stride), PACKED_RECORDS_SCHEMA
            )
        buckets = self._grouped(packed)
        return buckets.applyInArrow(
            lambda table: reducer(self._unpacked(table)), schema
        )

    def _strides(self) -> list[int]:
        strides = [1]
        while math.ceil(self.n_buckets / strides[0]) > FAN_OUT:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def _grouped(self, packed: DataFrame) -> GroupedData:
        n_partitions = choose_partition_count(
            packed.sparkSession, self.n_buckets, BUCKETS_PER_TASK
        )
        return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")

    def _repacker(self, stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda table: self._packed(self._unpacked(table), stride)

    def _packed(self, records: np.ndarray, stride: int) -> pa.Table:
        range_ids = records["bucket"] // np.uint32(stride)
        order = np.argsort((range_ids % FAN_OUT).astype(np.uint16), kind="stable")
        records = records.take(order)
        range_ids = range_ids[order]
        bounds = run_bounds(range_ids)
        # Delta-encode keys and byte-shuffle records so that everything but the hashes compresses well.
        first_keys = records["key"][bounds[:-1]]
        records["key"][1:] = np.diff(records["key"])
        records["key"][bounds[:-1]] = first_keys
        record_bytes = records.view(np.uint8).reshape(-1, self.record.itemsize)
        compress = zstandard.ZstdCompressor(level=1).compress
        blobs = [
            compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise(bounds)
        ]
        buckets = range_ids[bounds[:-1]].astype(np.int32)
        return pa.table({"bucket": buckets, "parcel": pa.array(blobs, pa.binary())})

    def _unpacked(self, table: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        buffers = []
        for blob in table["parcel"].to_pylist():
            byte_planes = np.frombuffer(decompress(blob), np.uint8).reshape(
                self.record.itemsize, -1
            )
            buffers.append(byte_planes.T.flatten())
            keys = buffers[-1].view(self.record)["key"]
            keys[:] = np.cumsum(keys)
        return np.concatenate(buffers).view(self.record)
