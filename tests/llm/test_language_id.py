"""Test language identification: held-out accuracy, n-gram backoff and undetermined languages."""

import math
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex

from flowlens.llm import queries
from flowlens.llm.language_id import fit_language_model, filter_by_language_score
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, to_tuples

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "aéiöñ"}
TRAINING_ROWS = [
    (n, generate_text(n, 300, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 2)
]


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[n : n + order] for n in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def expected_languages(texts: list[str | None]) -> list[tuple]:
    counts = {(lang, order): Counter() for lang in ALPHABETS for order in range(6)}
    for _, text, lang in TRAINING_ROWS:
        for order in range(6):
            counts[lang, order].update(
                f for word in text.split() for f in features(word, order)
            )
    unseen_prob = 0.1 * len(counts) / 4_000_000

    def score_word(word: str, lang: str) -> float:
        for order in (0, 5, 4, 3, 2, 1):
            in_vocab = [
                f
                for f in features(word, order)
                if any(counts[x, order][f] for x in ALPHABETS)
            ]
            if in_vocab:
                freqs = counts[lang, order]
                log_ratios = [
                    math.log(freqs[f] / freqs.total() / unseen_prob)
                    for f in in_vocab
                    if freqs[f]
                ]
                return sum(log_ratios) / len(in_vocab)
        return 0.0

    def predict_language(text: str) -> tuple:
        words = regex.findall(r"[\p{L}\p{M}]+", text.replace("İ", "i").lower())
        odds = {
            x: math.exp(sum(score_word(word, x) for word in words) / len(words))
            for x in ALPHABETS
        }
        confidence = max(odds.values()) / (10 + sum(odds.values()))
        return max(odds, key=odds.get), pytest.approx(confidence, 1e-5)

    return [
        predict_language(text) if regex.search(r"\p{L}", text or "") else ("und", 0)
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*TRAINING_ROWS, (8, "zzz", None), (9, None, "dd")])
    )


def test_scores_match_brute_force(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "жук",
        "DEF, fed!",
        TRAINING_ROWS[1][1],
        "ab" * 2_000,
    ]
    texts += [generate_text(n, 1 + n % 4, "abcdefghiéz") for n in range(40)]
    predictions_df = model.predict(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert to_tuples(predictions_df.select("lang_pred", "score")) == expected_languages(
        texts
    )


def test_filter_drops_only_low_scoring_rows(spark, model):
    clean = [(None, generate_text("new", 60_000, ALPHABETS["bb"]))]
    clean += [(1, generate_text("new", 9, ALPHABETS["cc"]))] * 2
    clean += [(5, f"{TRAINING_ROWS[0][1]} {TRAINING_ROWS[1][1]}")]
    docs = documents(spark, [*clean, (2, None), (3, "123"), (4, "жук и муха")])
    assert_rows_equal(
        filter_by_language_score(docs, model), to_tuples(documents(spark, clean))
    )


def test_peak_memory_does_not_scale_with_language_count(spark, model):
    large_model = fit_language_model(
        documents(spark, [(n, generate_text(n, 20), f"x{n}") for n in range(300)])
    )
    texts = pa.array([generate_text("long", 20_000), generate_text(7, 20)])
    peak_bytes = []
    for classifier in (model, large_model):
        classifier.classify(texts)
        tracemalloc.start()
        predictions = classifier.classify(texts)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert predictions[1]["lang_pred"].as_py() == "x7"
    assert peak_bytes[1] < 2 * peak_bytes[0]


def test_handles_empty_training_set(spark):
    untrained = fit_language_model(documents(spark, []))
    assert_rows_equal(
        untrained.predict(documents(spark, [(1, "abc")])).select("lang_pred"),
        [("und",)],
    )
    assert untrained.predict(documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = to_tuples(queries.language_predictions(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "abc", "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "zz")
        for n in range(20)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row[2] for row in to_tuples(queries.language_predictions(spark, str(tmp_path)))
    } == {"zz"}
