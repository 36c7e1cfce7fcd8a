"""Tests for sharded repeated-passage removal against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from flowlens.llm import exchange, fingerprints, passage_automata, repeated_passages
from flowlens.llm.frames import KeyedTable, Workspace
from flowlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, to_tuples


def expected_repeated_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        doc_words, removed = words(text), set()
        for start in range(len(doc_words) - window_size + 1):
            window = tuple(doc_words[start : start + window_size])
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        cleaned_text = " ".join(
            word for i, word in enumerate(doc_words) if i not in removed
        )
        expected.append((doc_id, len(doc_words), len(removed), cleaned_text, "extra"))
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], window_size: int) -> None:
    actual_df = remove_repeated_passages(documents(spark, rows), window_size)
    columns = "doc_id", "n_words", "n_removed", "text", "key"
    assert_rows_equal(
        actual_df.select(*columns), expected_repeated_passages(rows, window_size)
    )


def assign_random_ids(texts: list[str | None]) -> list[tuple]:
    return list(
        zip(random.Random(0).sample(range(-999, 999), len(texts)), texts, strict=True)
    )


@pytest.fixture
def tiny_shards(monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_WINDOWS", 500)
    monkeypatch.setattr(fingerprints, "HOT_IN_CORPUS", 12)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    monkeypatch.setattr(repeated_passages, "STRETCH_WINDOWS", 16)
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 25)
    monkeypatch.setattr(passage_automata, "AUTOMATON_CHARS", 60)
    monkeypatch.setattr("flowlens.runtime.BROADCAST_ROWS", 0)
    monkeypatch.setattr("flowlens.llm.marks.MAX_WORDS", 0)


def test_removes_injected_duplicate_passages(spark):
    passage = generate_text("passage", 60, "aé😀b")
    original = generate_text("original", 150)
    long_text = generate_text(0, 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, apply_random_edits(long_text, 500, 0)]
    texts += [apply_random_edits(original, n % 4, n) for n in range(12)]
    texts += [
        f"{generate_text(n, 30)}\n{passage}\t{generate_text(-n, n)}"
        for n in range(1, 6)
    ]
    texts += [" ".join(passage.split()[5 : 5 + n]) for n in (19, 20, 21)]
    texts += [
        "la " * 3_000,
        "to and fro " * 40,
        f"{generate_text('twice', 25)} " * 2,
        passage.upper(),
    ]
    assert_matches_brute_force(spark, assign_random_ids(texts), 20)


@pytest.mark.parametrize("token_values", [1 << 32, 50])
def test_dense_repeats_and_colliding_fingerprints(
    spark, tiny_shards, monkeypatch, token_values
):
    def fake_tokens(hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets << np.uint64(32)) | hashes % np.uint64(token_values)

    monkeypatch.setattr(fingerprints, "_tokens", fake_tokens)
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(0, 80)))
        for _ in range(70)
    ]
    assert_matches_brute_force(spark, assign_random_ids(texts + [texts[3]] * 40), 6)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(0, 30)
    assert_matches_brute_force(
        spark, [(None, text), (5, text), (5, text), (5, generate_text(1, 30))], 20
    )
    assert_matches_brute_force(spark, [], 20)


def test_duplicate_texts_do_not_skew_shards(spark, tiny_shards):
    rows = [(n, generate_text(0, 22)) for n in range(1_000)]
    assert_matches_brute_force(spark, rows, 20)
    keyed = KeyedTable.of(documents(spark, rows), "doc_id", "text")
    with Workspace(spark) as workspace:
        runs = workspace.store(
            repeated_passages._find_candidate_runs(keyed, 20, workspace)
        )
        routes, _ = repeated_passages._route_segments_to_shards(runs)
        shard_counts = to_tuples(
            routes.selectExpr("inline(routes)").groupBy("shard").count()
        )
    assert max(n for _, n in shard_counts) < 150
