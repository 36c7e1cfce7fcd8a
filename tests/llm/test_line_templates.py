"""Test that recurring template lines are removed and other lines are preserved byte for byte."""

import re
from collections import defaultdict

import pytest

from flowlens.llm import line_templates, queries
from flowlens.llm.line_templates import drop_template_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_rows_equal


def expected_cleaned_docs(rows: list[tuple], min_documents: int = 5) -> list[tuple]:
    def get_token_keys(line: str) -> list[tuple]:
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in words(line)
        ]
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def extract_template(line: str) -> object:
        fields = [(key[-1], len(support[key])) for key in get_token_keys(line)]
        if all(token == "<*>" for token, _ in fields):
            return line
        sorted_counts = sorted(n for token, n in fields[2:] if token != "<*>")
        median_support = sorted_counts[len(sorted_counts) // 2] if sorted_counts else 0
        return tuple("<*>" if 2 * n <= median_support else token for token, n in fields)

    doc_lines = [text.split("\n") if text else [] for _, text in rows]
    pairs = {
        (doc_idx, line)
        for doc_idx, lines in enumerate(doc_lines)
        for line in lines
        if words(line)
    }
    support = defaultdict(set)
    docs_by_template = defaultdict(set)
    for doc_idx, line in pairs:
        for key in get_token_keys(line):
            support[key].add((doc_idx, line))
    for doc_idx, line in pairs:
        docs_by_template[extract_template(line)].add(doc_idx)
    expected = []
    for (doc_id, text), lines in zip(rows, doc_lines, strict=True):
        content_lines = [
            line
            for line in lines
            if len(docs_by_template[extract_template(line)]) < min_documents
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(content_lines),
                text and "\n".join(content_lines),
            )
        )
    return expected


def clean_documents(spark, rows: list[tuple]):
    cleaned_df = drop_template_lines(documents(spark, rows))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", "text")


@pytest.mark.parametrize("leaf_chars", [line_templates.LEAF_CHARS, 600])
def test_treats_variable_fields_as_wildcards(spark, monkeypatch, leaf_chars):
    monkeypatch.setattr(line_templates, "LEAF_CHARS", leaf_chars)
    names = generate_text("names", 6).split()
    towns = generate_text("towns", 7).split()
    rows, expected = [], []
    for n in range(42):
        content_lines = [
            f"Posted by {generate_text(n, 6)}\r",
            "",
            f"  {n} {n + 1}",
            f"rare {chr(97 + n // 4)} line",
        ]
        boilerplate = [
            f"Posted by {names[n % 6]} from {towns[n % 7]} with the app",
            f"Page {n} of 42",
            f"{n}:00 closing\ttime",
            "All rights reserved",
        ]
        rows.append((n, "\n".join(boilerplate[:2] + content_lines + boilerplate[2:])))
        expected.append((n, 8, 4, "\n".join(content_lines)))
    assert_rows_equal(clean_documents(spark, rows), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "copy\n\n7 8")] * 3,
        *[(1, "7 8\ncopy")] * 2,
    ]
    rows += [(20, "only here\n" * 30_000), (21, f"{generate_text(0, 50_000)}\ncopy")]
    assert_rows_equal(clean_documents(spark, rows), expected_cleaned_docs(rows))
    assert clean_documents(spark, []).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    expected = expected_cleaned_docs(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows_equal(queries.template_line_removal(spark, sample_dir), expected)
