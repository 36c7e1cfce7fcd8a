"""Tokenize and dictionary-encode Arrow text batches so each distinct word is processed once."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text per chunk. Documents are never split, so a chunk may exceed this size.
CHUNK_BYTES = 4 << 20

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Encoded texts, where text `i` has the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> Self:
        """Encode each list of words as one text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = bounds_of(word_lists.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        bounds -= empty_indices.searchsorted(bounds)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def folded(self, separator: str) -> Self:
        """Lowercase the words and split them further on the regex `separator`."""
        parts = self.from_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), separator)
        )
        codes = self.substitute(
            pa.LargeListArray.from_arrays(parts.bounds, parts.codes)
        )
        return type(self)(
            parts.vocabulary, codes.values.to_numpy(), codes.offsets.to_numpy()
        )

    def substitute(self, replacements: pa.LargeListArray) -> pa.LargeListArray:
        """Map each word code to its list in `replacements` and concatenate the lists per text."""
        by_word = replacements.take(self.codes)
        offsets = by_word.offsets.to_numpy()[self.bounds]
        return pa.LargeListArray.from_arrays(offsets, by_word.values)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by vocabulary code, over the words of each text."""
        sums = np.zeros(len(self.sizes), values.dtype)
        has_words = self.sizes > 0
        sums[has_words] = np.add.reduceat(
            values[self.codes], self.bounds[:-1][has_words]
        )
        return sums

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return string_hashes(self.vocabulary)[self.codes]

    def joined(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words at `positions` with single spaces into texts of `sizes` words each."""
        words = self.vocabulary.take(self.codes[positions])
        word_lists = pa.LargeListArray.from_arrays(bounds_of(sizes), words)
        return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of a batch, each with about `CHUNK_BYTES` in its `text` column."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    for start, end in pairwise(run_bounds(bounds_of(sizes)[:-1] // CHUNK_BYTES)):
        yield batch.slice(start, end - start)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the offsets that delimit them."""
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, which is bijective, so distinct inputs never collide."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert `sizes` to offsets: 0 followed by the cumulative sums."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = bounds_of(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
