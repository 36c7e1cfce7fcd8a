"""Planted items are found at their exact distance, and clean texts are left alone."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark import Broadcast

from flowlens.llm import decontamination, queries
from flowlens.llm.benchmark_index import BenchmarkIndex, Tolerance
from flowlens.llm.decontamination import find_leaks, drop_contaminated_docs
from flowlens.llm.edit_embedding import substring_edit_distances
from flowlens.runtime import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, to_tuples

ITEM_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=9)


def folded(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def substring_edit_distance(item: list, text: list) -> int:
    costs = [0] * (len(text) + 1)
    for n, word in enumerate(item, 1):
        above, costs = costs, [n]
        for place, other in enumerate(text):
            costs.append(
                min(above[place] + (word != other), above[place + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


@given(SEQUENCES, SEQUENCES)
def test_distances_equal_the_textbook(item, text):
    assert substring_edit_distances(np.array([item]), np.array([text]))[
        0
    ] == substring_edit_distance(item, text)


@pytest.mark.parametrize("length", [6, 15, 40, 90, 250])
def test_recall_at_the_edge_of_the_tolerance(length):
    rng = random.Random(length)
    n_items = min(200, 6_000 // length)
    items = [generate_text((length, n), length) for n in range(n_items)]
    texts = [
        f"{generate_text(n, rng.randint(0, 9))} {apply_random_edits(item, length // 5, n)} {generate_text(-n, n % 9)}"
        for n, item in enumerate(items)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(n_items), "text": items}), Tolerance()
    )
    found = index.search(pa.array(texts)).to_pylist()
    assert sum(map(bool, found)) >= 0.98 * n_items
    for n, matches in enumerate(found):
        edits = substring_edit_distance(items[n].split(), texts[n].split())
        assert matches in ([], [{"item_id": n, "edits": edits}])


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 4_000])
def test_odd_rows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = generate_text("item", 20)
    long = generate_text("long", 1_500)
    filler = generate_text("filler", 60_000)
    parts = item.split()
    items = [
        (1, item),
        (1, item),
        (None, long),
        (3, None),
        (4, " ?! "),
        (5, "Yes, sir"),
    ]
    spoiled = ["x" if n % 4 == 1 else word for n, word in enumerate(parts)]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, " ".join(parts[:10])),
        (11, " ".join(parts[10:])),
        (12, " ".join(spoiled)),
        (13, "he said yes sir and left"),
        (20, filler),
    ]
    leaky = {
        (20, f"{filler} {item}"): [(1, 0)],
        (None, ",\n".join(parts).upper()): [(1, 0)],
        (21, " ".join(parts[:4] + spoiled[4:])): [(1, 4)],
        (22, f"{item} {long.replace(long.split()[700], 'x', 1)}"): [(None, 1), (1, 0)],
        (23, "YES SIR!"): [(5, 0)],
    }
    docs = documents(spark, [*clean, *leaky], 1)
    benchmark = create_local_dataframe(spark, items, ITEM_SCHEMA)
    found = find_leaks(docs, benchmark).selectExpr("doc_id", "inline_outer(matches)")
    expected = [(row[0], *match) for row, matches in leaky.items() for match in matches]
    assert_rows_equal(found, expected + [(doc_id, None, None) for doc_id, _ in clean])
    assert_rows_equal(
        drop_contaminated_docs(docs, benchmark), to_tuples(documents(spark, clean))
    )


def test_only_one_block_of_items_is_broadcast_at_a_time(spark, monkeypatch):
    events = []

    def noted(function):
        def run(*arguments):
            events.append(function.__name__)
            return function(*arguments)

        return run

    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    monkeypatch.setattr(decontamination, "share", noted(decontamination.share))
    monkeypatch.setattr(Broadcast, "destroy", noted(Broadcast.destroy))
    items = [(n, generate_text(n, 20)) for n in range(6)]
    found = find_leaks(
        documents(spark, items, 1), create_local_dataframe(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(
        found.selectExpr("doc_id", "inline(matches)"), [(n, n, 0) for n in range(6)]
    )
    assert events == ["share", "destroy"] * 3


def test_empty_tables(spark):
    no_items, items = (
        create_local_dataframe(spark, rows, ITEM_SCHEMA)
        for rows in ([], [(1, generate_text(0, 9))])
    )
    assert to_tuples(find_leaks(documents(spark, [(1, "a")]), no_items)) == [(1, [])]
    assert to_tuples(find_leaks(documents(spark, [(1, None)]), items)) == [(1, [])]
    assert drop_contaminated_docs(documents(spark, []), items).collect() == []


def test_sample_has_exactly_its_verbatim_items(spark, sample_dir):
    def spaced(table: str, key: str) -> dict:
        rows = read_sample_rows(sample_dir, table, key, "text")
        return {number: f" {' '.join(folded(text))} " for number, text in rows}

    docs = spaced("documents", "doc_id")
    items = spaced("benchmark", "item_id")
    expected = {
        key: [n for n, item in items.items() if item in text]
        for key, text in docs.items()
    }
    found = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_ids")
    assert any(expected.values()) and dict(to_tuples(found)) == expected
