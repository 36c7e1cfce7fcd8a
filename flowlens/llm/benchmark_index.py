"""In-memory index for fuzzy matching of a size-limited block of benchmark items against texts."""

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from flowlens.llm.edit_embedding import (
    RandomWalks,
    substring_edit_distances,
    estimate_walks_for_recall,
)
from flowlens.llm.words import (
    TokenizedTexts,
    bounds_of,
    merge_spans,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from flowlens.operators.arrays import positions_in_runs

# Random walks diverge on long sequences, so longer items are hashed in parts. If an item is within
# the edit tolerance, so is at least one of its parts. Verification still uses the whole item.
PART_WORDS = 96
# Maximum number of array elements per embedding or verification chunk.
MAX_CHUNK_CELLS = 1 << 20

MATCHES_TYPE = "array<struct<item_id: bigint, edits: int>>"

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_MAX_NGRAM_SIZE = 3

_Pairs = tuple[np.ndarray, np.ndarray]


class Tolerance(NamedTuple):
    """Match thresholds, and the target recall for matches at the maximum edit distance.

    A passage may differ from an item in up to `max_edit_percent` of the item's words. Items shorter
    than `min_words` words could occur by chance, so they only match against a whole text.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 6

    def edits(self, length: int) -> int:
        return length * self.max_edit_percent // 100


class _Multimap:
    """Multimap from 64-bit keys to integers, with vectorized lookup."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys, values = _distinct_pairs(keys, values)
        self._bounds = run_bounds(keys)
        self._values = values.astype(np.int32)
        self._keys = pd.Index(keys[self._bounds[:-1]])

    def find(self, keys: np.ndarray) -> _Pairs:
        """Return the index into `keys` and the stored value for every matching entry."""
        slots = self._keys.get_indexer(keys)
        key_indices = np.flatnonzero(slots >= 0)
        starts = self._bounds[slots[key_indices]]
        sizes = self._bounds[slots[key_indices] + 1] - starts
        return np.repeat(key_indices, sizes), self._values[concat_ranges(starts, sizes)]


class _FixedLengthIndex:
    """LSH index from signatures to the ids of equal-length word sequences."""

    def __init__(
        self,
        sequence_ids: np.ndarray,
        sequences: np.ndarray,
        max_edits: int,
        n_walks: int,
    ):
        self._words, unique_indices = np.unique(sequences, axis=0, return_inverse=True)
        self._numbers = _Multimap(unique_indices, sequence_ids)
        self._length = sequences.shape[1]
        self._n_edits = max_edits
        self.gram = min(_MAX_NGRAM_SIZE, self._length // (max_edits + 1))
        self._walks = RandomWalks.draw(self._length, range(n_walks))
        rows = np.arange(len(self._words))
        signature_chunks = self._signatures(self._words.ravel(), rows * self._length)
        signatures = np.concatenate([chunk for _, chunk in signature_chunks])
        self._tables = _Multimap(
            signatures.ravel(), np.repeat(rows, signatures.shape[1])
        )

    def grams(self) -> np.ndarray:
        ngrams = window_hashes(self._words.ravel(), self.gram)
        return ngrams[np.arange(len(ngrams)) % self._length <= self._length - self.gram]

    def collisions(self, words: np.ndarray, hits: np.ndarray) -> Iterator[_Pairs]:
        """Yield sequence ids and the start offsets of windows that share a signature with them."""
        for starts, signatures in self._signatures(words, self._windows(hits)):
            match_indices, unique_indices = self._tables.find(signatures.ravel())
            unique_indices, starts = _distinct_pairs(
                unique_indices, starts[match_indices // signatures.shape[1]]
            )
            match_indices, sequence_ids = self._numbers.find(
                unique_indices.astype(np.int64)
            )
            yield sequence_ids, starts[match_indices]

    def _windows(self, hits: np.ndarray) -> np.ndarray:
        """Return the starts of windows with enough `hits`. An edit changes at most `gram` n-grams."""
        span = self._length - self.gram
        min_hits = self._length + 1 - self.gram * (self._n_edits + 1)
        last_hits = hits[min_hits - 1 :]
        first_hits = hits[: len(last_hits)]
        in_window = last_hits - first_hits <= span
        starts, ends = merge_spans(
            last_hits[in_window] - span, first_hits[in_window] + 1
        )
        return concat_ranges(starts, ends - starts)

    def _signatures(self, words: np.ndarray, starts: np.ndarray) -> Iterator[_Pairs]:
        for chunk_starts in _iter_chunks(
            starts, self._walks.places.size + self._length
        ):
            windows = words.take(
                chunk_starts[:, None] + np.arange(self._length), mode="clip"
            )
            yield chunk_starts, self._walks.signatures(windows)


class BenchmarkIndex:
    """Index for finding passages within a word-level edit distance of a benchmark item.

    Words are lowercased runs of letters and digits. A count filter on the n-grams a window shares
    with items of the same length prunes most windows with no false negatives. The remaining
    windows are embedded and hashed, and the resulting candidates are verified exactly.
    """

    def __init__(self, items: pa.Table, tolerance: Tolerance):
        self._ids = items["item_id"].combine_chunks()
        self._tolerance = tolerance
        words = TokenizedTexts.split(items["text"].combine_chunks()).folded(
            _NON_WORD_PATTERN
        )
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.sizes
        n_parts = -(-words.sizes // PART_WORDS)
        self._item_of = np.repeat(np.arange(len(n_parts)), n_parts)
        sizes = words.sizes[self._item_of]
        part_counts = n_parts[self._item_of]
        self._offsets, ends = (
            sizes * (positions_in_runs(n_parts) + end) // part_counts for end in (0, 1)
        )

        @cache
        def estimate_walks(length: int) -> int:
            max_edits = math.ceil(length * tolerance.max_edit_percent / 100)
            return estimate_walks_for_recall(length, max_edits, tolerance.recall)

        self._groups = []
        for length in np.unique(ends - self._offsets).tolist():
            part_ids, max_edits = np.flatnonzero(
                ends - self._offsets == length
            ), tolerance.edits(length)
            starts = words.bounds[self._item_of[part_ids]] + self._offsets[part_ids]
            sequences = self._words[starts[:, None] + np.arange(length)]
            # Round the length up by at most 25% so that similar lengths reuse a cached estimate.
            granularity = 1 << max(length.bit_length() - 3, 0)
            n_walks = estimate_walks(length + -length % granularity) if max_edits else 1
            self._groups.append(
                _FixedLengthIndex(part_ids, sequences, max_edits, n_walks)
            )
        self._grams = {
            n: self._gram_table(n) for n in {group.gram for group in self._groups}
        }

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matching items and their minimum edit distances, as `MATCHES_TYPE`."""
        words = TokenizedTexts.split(texts).folded(_NON_WORD_PATTERN)
        hashes = words.hashes()
        verified = [np.empty((3, 0), np.int64)]
        candidates = zip(*self._candidates(hashes), strict=True)
        item_indices, segments = _distinct_pairs(*map(np.concatenate, candidates))
        for length in np.unique(self._sizes[item_indices]).tolist():
            for chunk in _iter_chunks(
                np.flatnonzero(self._sizes[item_indices] == length), 6 * length
            ):
                verified.append(
                    self._verified(
                        length,
                        item_indices[chunk],
                        segments[chunk],
                        hashes,
                        words.bounds,
                    )
                )
        verified = np.unique(np.concatenate(verified, axis=1), axis=1)
        text_indices, item_indices, distances = verified[
            :, run_bounds(verified[0], verified[1])[:-1]
        ]
        matches = pa.StructArray.from_arrays(
            [self._ids.take(item_indices), distances], ["item_id", "edits"]
        )
        n_matches = np.bincount(text_indices, minlength=len(texts))
        return pa.ListArray.from_arrays(bounds_of(n_matches), matches)

    def _gram_table(self, ngram_size: int) -> _Multimap:
        """Build an inverted index from each n-gram to the length groups that contain it."""
        ngrams = {
            i: group.grams()
            for i, group in enumerate(self._groups)
            if group.gram == ngram_size
        }
        group_ids = np.repeat(list(ngrams), list(map(len, ngrams.values())))
        return _Multimap(np.concatenate(list(ngrams.values())), group_ids)

    def _candidates(self, hashes: np.ndarray) -> Iterator[_Pairs]:
        """Yield candidate items and the item-length segments of `hashes` where they may start."""
        yield np.empty(0, np.int64), np.empty(0, np.int64)
        for ngram_size, table in self._grams.items():
            hits, group_ids = table.find(window_hashes(hashes, ngram_size))
            for group_id in np.unique(group_ids):
                for part_ids, starts in self._groups[group_id].collisions(
                    hashes, hits[group_ids == group_id]
                ):
                    item_indices = self._item_of[part_ids]
                    segments = (starts - self._offsets[part_ids]) // self._sizes[
                        item_indices
                    ]
                    yield _distinct_pairs(item_indices, segments)

    def _verified(
        self,
        length: int,
        item_indices: np.ndarray,
        segments: np.ndarray,
        hashes: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the text, item and exact edit distance of matches starting in or near `segments`."""
        max_edits = self._tolerance.edits(length)
        starts = segments * length
        endpoints = (np.maximum(starts + offset, 0) for offset in (0, 2 * length - 1))
        first, last = (
            bounds[:-1].searchsorted(endpoint, "right") - 1 for endpoint in endpoints
        )
        text_indices = concat_ranges(first, last - first + 1)
        text_sizes = bounds[text_indices + 1] - bounds[text_indices]
        size_ok = text_sizes >= length - max_edits
        if length < self._tolerance.min_words:
            size_ok &= text_sizes <= length + max_edits
        text_indices = text_indices[size_ok]
        pairs = np.repeat(np.arange(len(item_indices)), last - first + 1)[size_ok]
        positions = starts[pairs, None] + np.arange(
            -2 * max_edits, 2 * (length + max_edits)
        )
        in_text = (positions >= bounds[text_indices, None]) & (
            positions < bounds[text_indices + 1, None]
        )
        patterns = self._words[
            self._bounds[item_indices[pairs], None] + np.arange(length)
        ]
        distances = substring_edit_distances(
            patterns, hashes.take(positions, mode="clip") * in_text
        )
        return np.array([text_indices, item_indices[pairs], distances])[
            :, distances <= max_edits
        ]


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> _Pairs:
    order = np.lexsort((second, first))
    order = order[run_bounds(first[order], second[order])[:-1]]
    return first[order], second[order]


def _iter_chunks(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    chunk_size = max(MAX_CHUNK_CELLS // cells_per_value, 1)
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )
