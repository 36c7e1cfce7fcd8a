"""Per-shard repeated passage search: verify candidates, build automata and find matches."""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from flowlens.llm.words import bounds_of, merge_spans, concat_ranges, run_bounds

# Target number of pattern characters per automaton. Each character takes about 60 bytes.
AUTOMATON_CHARS = 1_000_000

SPANS_SCHEMA = pa.schema(
    {"key": pa.int64(), "start": pa.int64(), "end": pa.int64(), "window": pa.string()}
)


class Shard:
    """Concatenated document segments and their candidate runs of duplicate windows.

    Each input row has a document `key`, the segment's word offset `first`, its single-spaced
    `text`, and `runs`. A run is a candidate match between `length` windows at word `start` and
    those at `source_start` in document `source`, which are also in this shard. Internally,
    positions are word offsets into the concatenated text.
    """

    def __init__(self, table: pa.Table, width: int, segment_windows: int):
        table = table.sort_by([("key", "ascending"), ("first", "ascending")])
        # Deduplicate segments routed here more than once so that they do not match themselves.
        bounds = run_bounds(table["key"].to_numpy(), table["first"].to_numpy())
        segments = table.take(bounds[:-1])
        self._width = width
        self._keys = segments["key"].to_numpy()
        self._firsts = segments["first"].to_numpy()
        # Words never contain a newline, so this separator prevents matches across segments.
        self._text = (
            "".join(f" {text} \n" for text in segments["text"].to_pylist()) + " "
        )
        code_points = np.frombuffer(self._text.encode("utf-32-le"), "<u4")
        self._spaces = np.flatnonzero(code_points == ord(" "))
        is_end = code_points[self._spaces[:-1] + 1] == ord("\n")
        self._bases = np.append(0, np.flatnonzero(is_end) + 1)

        run_lists = table["runs"].combine_chunks()
        rows = bounds.searchsorted(run_lists.value_parent_indices(), "right") - 1
        runs = run_lists.flatten()
        start, self._lengths, source, source_start = (
            field.to_numpy() for field in runs.flatten()
        )
        segment_ids = zip(self._keys, self._firsts, strict=True)
        row_by_segment = {segment: row for row, segment in enumerate(segment_ids)}
        source_first = source_start - source_start % segment_windows
        source_rows = [
            row_by_segment[segment]
            for segment in zip(source, source_first, strict=True)
        ]
        self._starts = self._bases[rows] + start - self._firsts[rows]
        self._sources = self._bases[source_rows] + source_start - source_first

    def repeats(self) -> pa.Table:
        """Return the word spans that duplicate an earlier passage, plus any unverified windows.

        A candidate that fails text verification indicates a fingerprint collision. The windows on
        both sides of it are returned with their text so they can be compared across all shards.
        """
        passages, unverified = self._confirmed()
        starts, ends = map(np.concatenate, zip(*self._located(passages), strict=True))
        starts, ends = merge_spans(starts, ends)
        windows = [None] * len(starts) + [
            self._words(position, 1) for position in unverified
        ]
        starts = np.append(starts, unverified)
        ends = np.append(ends, unverified + self._width)
        rows = self._bases.searchsorted(starts, "right") - 1
        shifts = self._firsts[rows] - self._bases[rows]
        return pa.table(
            [self._keys[rows], starts + shifts, ends + shifts, windows],
            schema=SPANS_SCHEMA,
        )

    def _words(self, position: int, n_windows: int) -> str:
        end = position + n_windows + self._width - 1
        return self._text[self._spaces[position] : self._spaces[end] + 1]

    def _confirmed(self) -> tuple[Iterable[str], np.ndarray]:
        """Return the verified passages and the positions of unverified windows.

        Passages are split at every match boundary so that their window ranges do not overlap.
        """
        candidates = np.column_stack(
            [self._starts, self._sources, self._lengths]
        ).tolist()
        is_match = np.array(
            [self._words(a, n) == self._words(b, n) for a, b, n in candidates], bool
        )
        sources = np.sort(self._sources[is_match])
        ends = np.sort(self._sources[is_match] + self._lengths[is_match])
        bounds = np.union1d(sources, ends)
        is_repeated = (
            sources.searchsorted(bounds, "right") > ends.searchsorted(bounds, "right")
        )[:-1]
        passages = map(
            self._words, bounds[:-1][is_repeated], np.diff(bounds)[is_repeated]
        )
        unverified = (
            concat_ranges(s[~is_match], self._lengths[~is_match])
            for s in (self._starts, self._sources)
        )
        return passages, np.union1d(*unverified)

    def _located(
        self, passages: Iterable[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and end positions of each passage's occurrences after the first."""
        yield np.empty(0, np.int64), np.empty(0, np.int64)
        for automaton, word_counts in _build_automata(passages):
            matches = np.fromiter(
                chain.from_iterable(automaton.iter(self._text)), np.int64
            )
            end_char_offsets, passage_ids = matches.reshape(-1, 2).T
            order = np.argsort(passage_ids, kind="stable")
            duplicate_indices = np.delete(order, run_bounds(passage_ids[order])[:-1])
            ends = self._spaces.searchsorted(end_char_offsets[duplicate_indices])
            yield ends - word_counts[passage_ids[duplicate_indices]], ends


def _build_automata(
    passages: Iterable[str],
) -> Iterator[tuple[ahocorasick.Automaton, np.ndarray]]:
    """Yield size-bounded automata that map passages to ids, with each passage's word count."""
    passages = list(dict.fromkeys(passages))
    char_offsets = bounds_of(np.fromiter(map(len, passages), np.int64))[:-1]
    bounds = run_bounds(char_offsets // AUTOMATON_CHARS)
    for start, end in pairwise(bounds):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, passage in enumerate(passages[start:end]):
            automaton.add_word(passage, passage_id)
        automaton.make_automaton()
        yield automaton, np.array(
            [passage.count(" ") - 1 for passage in passages[start:end]]
        )
