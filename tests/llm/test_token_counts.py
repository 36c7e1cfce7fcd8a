"""Tests for the WordPiece automaton against greedy matching and the `tokenizers` library."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from flowlens.llm import queries
from flowlens.llm.token_counts import (
    WordPieceCounter,
    read_vocabulary,
    with_token_counts,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal

WORD_STRATEGY = st.text("abc", min_size=1, max_size=5)


def count_greedy_tokens(word: str, vocabulary: set[str]) -> int | None:
    count = 0
    while word:
        prefix = "##" if count else ""
        sizes = [
            size
            for size in range(1, len(word) + 1)
            if prefix + word[:size] in vocabulary
        ]
        if not sizes:
            return None
        word, count = word[max(sizes) :], count + 1
    return count


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    pieces = [
        "[UNK]",
        *read_vocabulary(queries.resolve_tokenizer_path(queries.WORDPIECE_MODEL_FILE)),
    ]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    return [
        (doc_id, len(set(e.word_ids)), len(e.ids), e.ids.count(0))
        for doc_id, e in encoded
    ]


@given(
    st.sets(WORD_STRATEGY),
    st.sets(WORD_STRATEGY),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, word
):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert WordPieceCounter(vocabulary).count(word) == count_greedy_tokens(
        word, vocabulary
    )


def test_failure_transition_can_emit_multiple_tokens(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counter = WordPieceCounter(read_vocabulary(str(tmp_path / "vocab.txt")))
    assert [counter.count(word) for word in ("abcdz", "abcdx", "abcd")] == [4, 1, None]
    assert counter.count("a" + "b" * 500_000) == 500_001


def test_long_text_without_spaces_is_counted_but_not_cached():
    counter = WordPieceCounter(["字", "##字"])
    counts = counter.count_texts(pa.array(["字字 " + "字" * 1_000] * 2))
    assert counts.field("n_tokens").to_pylist() == [1_002] * 2
    assert list(counter._remembered) == ["字字"]


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_counts(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_edge_cases_match_reference_tokenizer(spark, monkeypatch):
    monkeypatch.setattr("flowlens.llm.words.CHUNK_BYTES", 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, generate_text(0, 50_000)),
        (9, "##a ## b-c"),
    ]
    vocabulary = read_vocabulary(
        queries.resolve_tokenizer_path(queries.WORDPIECE_MODEL_FILE)
    )
    counts_df = with_token_counts(documents(spark, rows), vocabulary)
    assert_rows_equal(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"),
        reference_token_counts(rows),
    )
    assert with_token_counts(documents(spark, []), []).collect() == []
