"""Greedy WordPiece token counting in linear time, without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), storing only the length
of each list of failure pops.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from flowlens.llm.frames import apply_text_udf, with_struct_fields
from flowlens.llm.words import TokenizedTexts
from flowlens.runtime import share

CONTINUATION_PREFIX = "##"
# Per-worker cache limits: number of entries and word length. In scripts written without spaces,
# a whitespace-delimited word can be an entire paragraph.
REMEMBERED_WORDS, REMEMBERED_CHARS = 500_000, 40

# BERT pre-tokenization: split on whitespace and isolate each punctuation mark or ASCII symbol.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_ROOT, _SUFFIX_ROOT, _NO_NODE = 0, 1, -1


class WordPieceCounter:
    """Counts tokens using tries of word-initial and `##` pieces, connected by failure links.

    When a node has no edge for a character, greedy matching emits `pops[node]` pieces and resumes
    at `links[node]`, so it never backtracks over the input.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.links, self.pops = [_NO_NODE] * len(self.edges), [0] * len(self.edges)
        self._remembered: dict[str, tuple[int, int, int]] = {}
        queue = deque([_WORD_ROOT, _SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _SUFFIX_ROOT, 1
                else:
                    self.links[node], n_popped = self._step(
                        self.links[parent], character
                    )
                    self.pops[node] = self.pops[parent] + n_popped

    def _insert(self, piece: str) -> int:
        node = _SUFFIX_ROOT if piece.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _step(self, node: int, character: str) -> tuple[int, int]:
        """Consume `character` and return the next node and the number of pieces popped."""
        n_popped = 0
        while node != _NO_NODE:
            if character in self.edges[node]:
                return self.edges[node][character], n_popped
            node, n_popped = self.links[node], n_popped + self.pops[node]
        return _NO_NODE, 0

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if it cannot be tokenized."""
        node, total = _WORD_ROOT, 0
        for character in word:
            node, n_popped = self._step(node, character)
            total += n_popped
        while node not in (_SUFFIX_ROOT, _NO_NODE):
            node, total = self.links[node], total + self.pops[node]
        return total if node == _SUFFIX_ROOT else None

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.split(texts)
        if len(self._remembered) > REMEMBERED_WORDS:
            self._remembered.clear()
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        word_stats = [
            self._remembered.get(word) or self._tally(word) for word in unique_words
        ]
        totals = map(words.totals, np.array(word_stats, np.int64).reshape(-1, 3).T)
        return pa.StructArray.from_arrays(
            list(totals), ["n_words", "n_tokens", "n_unknown"]
        )

    def _tally(self, raw_word: str) -> tuple[int, int, int]:
        counts = [self.count(word) for word in _WORD.findall(raw_word)]
        stats = len(counts), sum(count or 1 for count in counts), counts.count(None)
        if len(raw_word) <= REMEMBERED_CHARS:
            self._remembered[raw_word] = stats
        return stats


def read_vocabulary(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a text file (one piece per line) or SentencePiece `.model`.

    SentencePiece pieces prefixed with `▁` are word-initial and the rest are continuations.
    Single characters can be both.
    """
    if not path.endswith(".model"):
        return [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    initial = {
        piece.lstrip("▁") for piece in pieces if piece[0] == "▁" or len(piece) == 1
    }
    return sorted(initial - {""}) + [
        CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != "▁"
    ]


def with_token_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each row's full `text`, without a shuffle.

    A word that cannot be tokenized counts as one unknown token; there is no word length limit.
    Null and empty texts have zero counts. All rows are preserved, including duplicates, and
    existing columns with these names are overwritten.
    """
    counter = share(docs.sparkSession, WordPieceCounter(vocabulary))
    counts = apply_text_udf(
        lambda texts: counter.value.count_texts(texts),
        "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>",
    )
    return with_struct_fields(docs, counts)
