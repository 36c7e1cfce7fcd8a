"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest

from flowlens.llm import exchange, fingerprints, jaccard_join
from flowlens.llm.components import connected_components
from flowlens.llm.frames import KeyedTable, Workspace
from flowlens.llm.jaccard_join import find_similar_pairs, find_similarity_clusters
from flowlens.llm.shingles import shingle_sets
from flowlens.runtime import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, to_tuples


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def all_links(shingles_by_id: dict, threshold_pct: int) -> list[tuple]:
    return [
        (right_id, left_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingles_by_id.items()), 2
        )
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def expected_duplicate_classes(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for src, dst, _ in all_links(shingles_by_id, threshold_pct):
        merged = clusters[src] | clusters[dst]
        clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(members), len(members))
        for doc_id, members in clusters.items()
    ]


def make_near_duplicate_docs() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É b",
        "é b",
        "a b c d",
        "a b c d e",
        "a " * 30,
        "A " * 7,
    ]
    for seed in range(8):
        original = generate_text(seed, 40 + 25 * seed)
        texts += [
            original.upper(),
            *(apply_random_edits(original, n % 6, (seed, n)) for n in range(10)),
        ]
    chain_tokens = generate_text("chain", 300).split()
    texts += [
        " ".join(chain_tokens[start : start + 104]) for start in range(0, 190, 10)
    ]
    boundary_tokens = generate_text("edge", 104).split()
    texts += [
        " ".join(boundary_tokens),
        " ".join(boundary_tokens[:84]),
        " ".join(boundary_tokens[21:]),
    ]
    texts += [
        generate_text("long", 30_000),
        apply_random_edits(generate_text("long", 30_000), 300, 0),
    ]
    return list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Force large-scale code paths on small inputs: many buckets, multi-hop shuffles, hot keys."""
    monkeypatch.setattr(fingerprints, "BUCKET_WINDOWS", 150)
    monkeypatch.setattr(fingerprints, "HOT_IN_CORPUS", 60)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    monkeypatch.setattr("flowlens.runtime.BROADCAST_ROWS", 0)
    monkeypatch.setattr("flowlens.llm.marks.MAX_WORDS", 0)


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_docs()
    docs = documents(spark, rows)
    expected = expected_duplicate_classes(rows)
    clusters = find_similarity_clusters(docs)
    assert_rows_equal(clusters.classes(), expected)
    canonical_ids = {canonical_id for _, _, canonical_id, _ in expected}
    assert_rows_equal(
        clusters.representatives(),
        [row for row in to_tuples(docs) if row[0] in canonical_ids],
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_docs()
    links = all_links({doc_id: shingles(text, 5) for doc_id, text in rows}, 80)
    n_links = Counter(doc_id for *endpoints, _ in links for doc_id in endpoints)
    clusters_df = find_similarity_clusters(
        documents(spark, rows), count_links=True
    ).classes()
    assert_rows_equal(
        clusters_df,
        [(*row, n_links[row[0]]) for row in expected_duplicate_classes(rows)],
    )


def test_finds_all_pairs_with_dense_overlaps(spark, tiny_buckets):
    rng = random.Random(1)
    vocabulary = generate_text(1, 22).split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 14)))) for n in range(200)
    ]
    docs = documents(spark, rows)
    assert_rows_equal(
        find_similarity_clusters(docs, 1, 60).classes(),
        expected_duplicate_classes(rows, 1, 60),
    )
    canonical_ids = {shingles(text, 1): doc_id for doc_id, text in reversed(rows)}
    duplicates = [
        (n, canonical_ids[shingles(text, 1)], 1.0)
        for n, text in rows
        if n not in canonical_ids.values()
    ]
    links = all_links(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 60
    )
    assert_rows_equal(find_similar_pairs(docs, 1, 60), links + duplicates)


def test_treats_null_and_duplicate_ids_as_separate_documents(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (7, text_b),
        (None, "lone"),
        (None, None),
    ]
    expected = [(7, 26, 7, 3), (7, 26, 7, 3), (None, 26, 7, 3), (7, 26, 7, 1)]
    clusters = find_similarity_clusters(documents(spark, rows))
    assert_rows_equal(
        clusters.classes(), [*expected, (None, 1, None, 1), (None, 0, None, 1)]
    )
    assert_rows_equal(
        clusters.representatives().select("doc_id", "text"), [rows[0], *rows[3:]]
    )


def test_handles_empty_input(spark):
    assert find_similarity_clusters(documents(spark, [])).classes().collect() == []


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark):
    original = generate_text(0, 150)
    template = generate_text(1, 100)
    texts = [
        original,
        *(apply_random_edits(original, 1 + n % 3, n) for n in range(600)),
    ]
    texts += [f"{template} {generate_text(('own', n), 18)}" for n in range(600)]
    keyed = KeyedTable.of(documents(spark, enumerate(texts)), "doc_id", "text")
    with Workspace(spark) as workspace:
        join = jaccard_join._GroupedJoin(keyed, 5, 80, workspace)
        pairs = workspace.store(join.hub_pairs())
        components = connected_components(
            join.verified(pairs).drop("jaccard"), workspace
        )
        assert Counter(component_id for _, component_id in to_tuples(components)) == {
            0: len(set(texts[:601])) - 1
        }
        assert pairs.count() + join.pairs_across(components).count() < 3 * len(texts)


def test_hot_shingles_do_not_skew_buckets(spark, tiny_buckets):
    rows = [
        (n, "one hot shingle" if n % 3 else generate_text(n // 6, 3))
        for n in range(1_500)
    ]
    texts = KeyedTable.of(documents(spark, rows), "doc_id", "text").texts()
    with Workspace(spark) as workspace:
        shingle_hashes = fingerprints.Fingerprints(
            texts, partial(shingle_sets, 5), workspace
        )
        bucket_sizes = shingle_hashes.recurring(
            lambda bucket: pa.table({"n": [len(bucket.key)]}), "n bigint"
        )
        bucket_sizes = [n for (n,) in to_tuples(bucket_sizes)]
    assert (len(bucket_sizes), sum(bucket_sizes)) == (10, 1_500) and max(
        bucket_sizes
    ) < 200


def test_long_path_forms_one_connected_component(spark):
    keys = random.Random(0).sample(range(1_000), 64)
    links = create_local_dataframe(
        spark, zip(keys, keys[1:], strict=False), "one bigint, other bigint"
    )
    with Workspace(spark) as workspace:
        components = connected_components(links, workspace)
        assert_rows_equal(
            components, [(key, min(keys)) for key in keys if key != min(keys)]
        )
