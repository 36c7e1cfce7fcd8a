"""Find repeated word windows in a corpus by hash, with their counts and first occurrences."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.llm.exchange import PACKED_RECORDS_SCHEMA, RecordExchange
from flowlens.llm.frames import Workspace
from flowlens.llm.words import bounds_of, chunks, run_bounds, mix64
from flowlens.runtime import share

# Target number of windows per bucket. Each bucket is sorted by a single task.
BUCKET_WINDOWS = 500_000
# Minimum counts for a hot window: within one chunk, and summed over the chunks that qualify.
HOT_IN_CHUNK, HOT_IN_CORPUS = 4, 1_000
MAX_HOT_WINDOWS = 2_000_000

_POSTING = np.dtype(
    [("key", "<i8"), ("bucket", "<u4"), ("token", "<u8"), ("note", "<i4")]
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "n": pa.int64(),
        "digest": pa.binary(),
        "hash": pa.int64(),
        "note": pa.int64(),
    }
)


class HashedWindows(NamedTuple):
    """Windows of a batch of texts: a count per text, and a hash and integer payload per window."""

    sizes: np.ndarray
    hashes: np.ndarray
    notes: np.ndarray


class RepeatedWindows(NamedTuple):
    """Windows whose token occurs `count` times, first at the minimum (`first_key`, `first_note`).

    A token is a hash truncated to its bucket id plus 32 bits. Identical windows always share a
    token, and about one in 8,000 other windows collides by chance. For a hot token, `count` may be
    an undercount and the reported first occurrence may be later than the true one. The count is
    still the same for all its windows, and no window precedes its reported first occurrence.
    """

    key: np.ndarray
    note: np.ndarray
    token: np.ndarray
    count: np.ndarray
    first_key: np.ndarray
    first_note: np.ndarray


class Fingerprints:
    """Two-pass fingerprinting of `texts`: detect hot windows, then partition all windows by bucket.

    `documents` holds each text's `key`, its window count `n` and a `digest` of its window hashes.
    """

    def __init__(
        self,
        texts: DataFrame,
        windows_of: Callable[[pa.Array], HashedWindows],
        workspace: Workspace,
    ):
        self._texts = texts
        self._windows_of = windows_of
        self._workspace = workspace
        summarize = partial(_summarize_documents, windows_of)
        self._summary = workspace.store(
            texts.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA))
        )
        self.documents = self._summary.where("hash IS NULL").select(
            "key", "n", "digest"
        )
        self._n_windows = self.documents.select(F.sum("n")).first()[0] or 0
        self.n_buckets = max(math.ceil(self._n_windows / BUCKET_WINDOWS), 1)

    def recurring(
        self, reducer: Callable[[RepeatedWindows], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `reducer` to the repeated windows in each bucket."""
        exchange = RecordExchange(_POSTING, self.n_buckets)
        hot = share(self._workspace.spark, _HotTokens(self._hot_windows(), exchange))
        build_postings = partial(_build_postings, self._windows_of, exchange, hot)
        packed = self._texts.mapInArrow(build_postings, PACKED_RECORDS_SCHEMA)
        return exchange.gather(
            packed,
            lambda postings: reducer(_find_repeated_windows(postings, hot.value)),
            schema,
            self._workspace,
        )

    def _hot_windows(self) -> pa.Table:
        """Collect the hot windows. The frequency threshold limits them to `MAX_HOT_WINDOWS` rows."""
        return (
            self._summary.where("hash IS NOT NULL")
            .groupBy("hash")
            .agg(F.sum("n").alias("n"), F.min(struct("key", "note")).alias("first"))
            .where(col("n") >= max(HOT_IN_CORPUS, self._n_windows / MAX_HOT_WINDOWS))
            .select("hash", "n", "first.*")
            .toArrow()
        )


class _HotTokens:
    """Broadcast counts and first occurrences of hot tokens, so their windows need no co-location."""

    def __init__(self, windows: pa.Table, exchange: RecordExchange):
        hashes = windows["hash"].to_numpy().view(np.uint64)
        tokens, rows = np.unique(
            _tokens(hashes, exchange.bucket_of(hashes)), return_index=True
        )
        self._tokens = pd.Index(tokens)
        columns = (windows[name].to_numpy()[rows] for name in ("n", "key", "note"))
        self.counts, self.keys, self.notes = columns

    def find(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hot posting's index, lookup slot and whether it follows the first occurrence."""
        slots = self._tokens.get_indexer(postings["token"])
        rows = np.flatnonzero(slots >= 0)
        slots = slots[rows]
        keys = postings["key"][rows]
        payloads = postings["note"][rows]
        first_keys = self.keys[slots]
        first_payloads = self.notes[slots]
        is_later = np.where(
            keys == first_keys, payloads > first_payloads, keys > first_keys
        )
        return rows, slots, is_later


def _tokens(hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (buckets << np.uint64(32)) | hashes.astype(np.uint32)


def _iter_hashed_chunks(
    windows_of: Callable[[pa.Array], HashedWindows], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, HashedWindows]]:
    for batch in batches:
        for chunk in chunks(batch):
            yield chunk["key"].to_numpy(), windows_of(chunk["text"])


def _summarize_documents(
    windows_of: Callable[[pa.Array], HashedWindows], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, (sizes, hashes, payloads) in _iter_hashed_chunks(windows_of, batches):
        bounds = bounds_of(sizes)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(bounds)
        ]
        yield pa.record_batch(
            [keys, sizes, digests, *[pa.nulls(len(keys))] * 2], schema=_SUMMARY_SCHEMA
        )
        rows, group_bounds = _find_frequent_values(hashes, HOT_IN_CHUNK)
        doc_keys = keys[bounds.searchsorted(rows, "right") - 1]
        first_keys, first_payloads = _first_places(
            doc_keys, payloads[rows], group_bounds
        )
        frequent_hashes = hashes[rows[group_bounds[:-1]]].view(np.int64)
        columns = [
            first_keys,
            np.diff(group_bounds),
            pa.nulls(len(frequent_hashes)),
            frequent_hashes,
            first_payloads,
        ]
        yield pa.record_batch(columns, schema=_SUMMARY_SCHEMA)


def _build_postings(
    windows_of: Callable[[pa.Array], HashedWindows],
    exchange: RecordExchange,
    hot: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for keys, (sizes, hashes, payloads) in _iter_hashed_chunks(windows_of, batches):
        postings = np.empty(len(hashes), _POSTING)
        buckets = exchange.bucket_of(hashes)
        postings["key"], postings["note"] = np.repeat(keys, sizes), payloads
        postings["bucket"], postings["token"] = buckets, _tokens(hashes, buckets)
        rows, _, is_later = hot.value.find(postings)
        salted_rows = rows[is_later]
        salts = mix64(postings["key"][salted_rows]) + payloads[salted_rows].astype(
            np.uint64
        )
        postings["bucket"][salted_rows] = exchange.bucket_of(
            mix64(hashes[salted_rows] ^ salts)
        )
        yield from exchange.pack(postings).to_batches()


def _find_repeated_windows(postings: np.ndarray, hot: _HotTokens) -> RepeatedWindows:
    rows, slots, is_later = hot.find(postings)
    unsalted = np.delete(postings, rows[is_later])
    salted = postings.take(rows[is_later])
    # After salting, a hot token's first occurrence may be its only posting in the original bucket.
    unsalted_hot_tokens = postings["token"][rows[~is_later]]
    indices, group_bounds = _find_frequent_values(
        unsalted["token"], 2, also=unsalted_hot_tokens
    )
    unsalted = unsalted.take(indices)
    counts = np.diff(group_bounds)
    slots = slots[is_later]
    first_keys, first_payloads = _first_places(
        unsalted["key"], unsalted["note"], group_bounds
    )
    repeated = np.concatenate([unsalted, salted])
    totals = np.concatenate([np.repeat(counts, counts), hot.counts[slots]])
    hot_rows, hot_slots, _ = hot.find(unsalted)
    totals[hot_rows] = hot.counts[hot_slots]
    return RepeatedWindows(
        repeated["key"],
        repeated["note"],
        repeated["token"],
        totals,
        np.concatenate([np.repeat(first_keys, counts), hot.keys[slots]]),
        np.concatenate([np.repeat(first_payloads, counts), hot.notes[slots]]),
    )


def _find_frequent_values(
    values: np.ndarray, min_count: int, also: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Find the values that occur at least `min_count` times or are listed in `also`.

    Return their indices, sorted by value, and the bounds of each group of equal values.
    """
    sorted_values = np.sort(values)
    shifted = sorted_values[min_count - 1 :]
    selected = shifted[shifted == sorted_values[: len(shifted)]]
    selected = pd.unique(selected if also is None else np.concatenate([selected, also]))
    indices = np.flatnonzero(pd.Index(selected).get_indexer(values) >= 0)
    indices = indices[np.argsort(values[indices])]
    return indices, run_bounds(values[indices])


def _first_places(
    keys: np.ndarray, payloads: np.ndarray, group_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum (key, payload) pair in each group."""
    first_keys = np.minimum.reduceat(keys, group_bounds[:-1])
    is_first_key = keys == np.repeat(first_keys, np.diff(group_bounds))
    payloads = np.where(is_first_key, payloads, payloads.max(initial=0))
    return first_keys, np.minimum.reduceat(payloads, group_bounds[:-1])
