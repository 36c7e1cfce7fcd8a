"""Word shingle sets represented as sorted 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.fingerprints import HashedWindows
from flowlens.llm.words import TokenizedTexts, bounds_of, concat_ranges, window_hashes


def shingle_sets(width: int, texts: pa.Array) -> HashedWindows:
    """Return each text's sorted, distinct shingle hashes, each tagged with the size of its set.

    Only ASCII letters are lowercased. A text with fewer than `width` words produces one shingle,
    and a text with no words produces none.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still produce one full-width shingle.
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.hashes()
    sizes = np.maximum(words.sizes - width + 1, np.sign(words.sizes))
    hashes = window_hashes(padded, width)[concat_ranges(starts, sizes)]
    bounds = bounds_of(sizes)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[bounds] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    sizes = np.diff(bounds - duplicate_indices.searchsorted(bounds))
    return HashedWindows(
        sizes, np.delete(hashes, duplicate_indices), np.repeat(sizes, sizes)
    )


def packed_sets(width: int, texts: pa.Array) -> pa.Array:
    """Serialize each text's shingle set to bytes for use with `overlaps`."""
    sizes, hashes, _ = shingle_sets(width, texts)
    spans = pairwise(bounds_of(sizes).tolist())
    return pa.array([hashes[start:end].tobytes() for start, end in spans], pa.binary())


def overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of packed shingle sets."""
    counts = []
    for left_set, right_set in zip(left, right, strict=True):
        merged = np.sort(
            np.frombuffer(left_set.as_py() + right_set.as_py(), np.uint64),
            kind="stable",
        )
        counts.append(np.count_nonzero(merged[1:] == merged[:-1]))
    return pa.array(counts, pa.int64())
