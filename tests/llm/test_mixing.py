"""Test source mixing: weighted targets, dual-optimal sampling rates and rounded copy counts."""

import math
import random
from fractions import Fraction

import pytest

from flowlens.llm import queries
from flowlens.llm.mixing import mix_sources
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_rows_equal, to_tuples


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["Z"] * 300 + ["a"] * 4 + ["é"] * 60 + ["😀"] * 150 + ["￿"] * 90 + [None] * 25
    )
    rows = [("w " * int(rng.lognormvariate(3, 1)), source) for source in sources]
    rows += [(text, "Z") for text in EDGE_CASE_TEXTS] + [
        ("w " * 9_000, "😀"),
        (None, ""),
    ]
    rows += [("same size", "é")] * 300
    return [(n, text, None, source) for n, (text, source) in enumerate(rows)]


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_source = next(
            (
                s
                for s, weight in weights.items()
                if weight * size_per_weight > 3 * sizes[s]
            ),
            ...,
        )
        if capped_source is ...:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets[capped_source] = 3 * sizes[capped_source]
        del weights[capped_source]


def group_by_source(plan_df) -> dict:
    groups = {}
    for row in plan_df.collect():
        groups.setdefault(row.source, []).append(row)
    return groups


def assert_near_targets(groups: dict) -> None:
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    for source, target in expected_targets(sizes).items():
        rows = groups[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(float(target)) for row in rows)
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            float(target), rel=1e-5
        )
        assert all(
            abs(row.copies - row.rate) < 1 and 0 <= row.copies <= 3 for row in rows
        )
        abs_error = abs(sum(row.size * row.copies for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2
        assert len(rows) < 25 or abs_error <= 0.01 * target


@pytest.mark.parametrize("length_tilt", [1, 0])
def test_sampling_rates_follow_exponential_tilt_and_meet_targets(spark, length_tilt):
    rows = make_corpus()
    docs = documents(spark, rows)
    plan_df = mix_sources(docs, queries.cyclic_weights, length_tilt=length_tilt).plan()
    assert_rows_equal(
        plan_df.select("doc_id", "size"), [(row[0], len(words(row[1]))) for row in rows]
    )
    groups = group_by_source(plan_df)
    assert_near_targets(groups)
    for source_rows in groups.values():
        unclipped_rows = [
            row for row in source_rows if row.size and 1e-300 < row.rate < 3
        ]
        tilts = [math.log(row.rate) / row.size**length_tilt for row in unclipped_rows]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mixing_is_deterministic_and_replicates_rows_as_planned(spark):
    rows = make_corpus()
    docs = documents(spark, rows)
    mixture = mix_sources(docs, queries.cyclic_weights)
    reordered_mixture = mix_sources(
        documents(spark, rows[::-1], 7), queries.cyclic_weights
    )
    copies = dict(to_tuples(reordered_mixture.plan().select("doc_id", "copies")))
    assert_rows_equal(
        mixture.documents(),
        [row for row in to_tuples(docs) for _ in range(copies[row[0]])],
    )


def test_explicit_weights_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b", None, "x"),
        *[(1, "c", None, "x")] * 2,
        (1, "d e f g", None, "y"),
    ]
    mixed_df = mix_sources(
        documents(spark, [*rows, (2, None, None, "y")]), {"x": 1}
    ).documents()
    assert_rows_equal(
        mixed_df.select("doc_id", "text"),
        [*(row[:2] for row in rows[:3] * 2), (2, None)],
    )
    assert mix_sources(documents(spark, []), {}).documents().collect() == []


def test_sample_mixture_meets_targets(spark, sample_dir):
    groups = group_by_source(queries.source_mixture(spark, sample_dir))
    assert_near_targets(groups)
    assert all(
        row.taken == row.size * row.copies for rows in groups.values() for row in rows
    )
