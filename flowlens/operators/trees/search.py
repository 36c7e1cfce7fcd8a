"""Distributed search for the exact best split of nodes that are too large for one task.

Sorting every feature of every node would shuffle the whole table at each level. Instead, tasks
count classes in a few histogram bins (*cells*) per feature and shuffle only those counts. The
counts give the exact impurity of a split between two cells, and a lower bound for all splits inside
a cell. Ranges of cells (*spans*) are pruned if their bound is worse than the best split so far. The
rest are recounted at finer resolution, down to single values. A node usually converges in two or
three passes, independently of other nodes.

A *count vector* holds one count per class, followed by the number of underlying stored rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.operators.axis_splits import AxisSplits
from flowlens.operators.trees import cells
from flowlens.operators.trees.gini import exact_impurity, midpoint
from flowlens.runtime import cores, share

# Maximum number of class counts per pass. Spans over this limit are deferred to the next pass.
PASS_COUNTS = 2_000_000
# A span too large to count per distinct value is divided into cells of about CELL_ROWS rows. There
# are 2 ** n cells, with n bounded by CELL_BITS; finer histograms would be as large as the input.
CELL_ROWS = 512
CELL_BITS = (5, 10)


class Split(NamedTuple):
    """A split with the count vectors of both sides. Better splits sort first."""

    impurity: Fraction
    axis: int
    threshold: float
    left: list[int]
    right: list[int]

    @property
    def sizes(self) -> tuple[int, int]:
        return sum(self.left[:-1]), sum(self.right[:-1])


class Span(NamedTuple):
    """The range `low` to `high` of one feature in one node, with count vectors for rows outside it.

    `floor` is a lower bound on the impurity of any split in the range. `n_stored` is None if the
    span covers the whole feature.
    """

    axis: int
    node: int
    low: float
    high: float
    below: list[int]
    above: list[int]
    n_stored: int | None = None
    floor: float = 0.0


@dataclass(frozen=True)
class SplitSearch:
    """Histogram-based split search. `edges` defines each feature's initial cells. Spans of at most
    `exact_rows` rows are counted per distinct value."""

    edges: list[np.ndarray]
    n_classes: int
    exact_rows: int

    def best_splits(
        self,
        blocks: DataFrame,
        tree: AxisSplits,
        nodes: Sequence[int],
        per_feature: bool = False,
    ) -> list[tuple[int, Split]]:
        """Return the best split per node, or per node and feature. `nodes` are leaves of `tree`."""
        searches = ActiveSearches(self, blocks, per_feature)
        splits = []
        searches.enter(nodes)
        while searches.waiting:
            splits += searches.advance(tree)
        return splits

    def look_into(
        self, blocks: DataFrame, tree: AxisSplits, spans: list[Span]
    ) -> list[dict]:
        """Run one pass: build histograms map-side, then evaluate split candidates.

        `spans` must be sorted by node.
        """
        *columns, _, _ = map(np.array, zip(*spans, strict=True))
        shifts = np.array(list(map(self._shift, spans)))
        plan = cells.PassPlan(tree, *columns, shifts, max(map(len, self.edges)) + 1)
        plan_bc = share(blocks.sparkSession, plan)
        candidates = (
            blocks.mapInArrow(partial(cells.count, plan_bc), cells.SPAN_COUNTS_SCHEMA)
            .repartition(min(len(spans), cores(blocks.sparkSession)), "span")
            .sortWithinPartitions("span")
            .mapInArrow(
                partial(cells.assess, plan_bc),
                from_arrow_schema(cells.CANDIDATE_SCHEMA),
            )
            .toArrow()
        )
        plan_bc.destroy()
        return candidates.to_pylist()

    def _shift(self, span: Span) -> int:
        """Return the number of low-order bits to ignore when binning this span's values."""
        if span.n_stored is None:
            return cells.BY_EDGES
        if span.n_stored <= self.exact_rows:
            return 0
        low, high = cells.to_sortable_bits(np.array([span.low, span.high])).tolist()
        bits = min(
            max((span.n_stored // CELL_ROWS).bit_length(), CELL_BITS[0]), CELL_BITS[1]
        )
        return max(0, (high - low).bit_length() - bits)


class ActiveSearches:
    """Tracks in-progress split searches.

    Between passes, nodes may be added and rows of inactive nodes may be dropped from `blocks`.
    """

    def __init__(
        self, search: SplitSearch, blocks: DataFrame, per_feature: bool = False
    ):
        self._search = search
        self.blocks = blocks
        self._per_feature = per_feature
        self._leaders: dict[tuple[int, int], Split] = {}
        self.waiting: list[Span] = []

    def enter(self, nodes: Sequence[int]) -> None:
        zeros = [0] * (self._search.n_classes + 1)
        axes = range(len(self._search.edges))
        self.waiting += [
            Span(a, n, -np.inf, np.inf, zeros, zeros) for n in nodes for a in axes
        ]

    def advance(self, tree: AxisSplits) -> list[tuple[int, Split]]:
        """Run one pass and return the splits that are now known to be optimal."""
        batch_size = max(1, PASS_COUNTS // (cells.SUBSPANS + self._search.n_classes))
        pending = self.waiting[:-batch_size]
        spans = sorted(
            self.waiting[-batch_size:], key=attrgetter("node", "axis", "low")
        )
        for candidate in self._search.look_into(self.blocks, tree, spans):
            span = spans[candidate.pop("span")]
            if candidate.pop("is_split"):
                split, search_key = _build_split(span.axis, candidate), self._contest(
                    span
                )
                self._leaders[search_key] = min(
                    split, self._leaders.get(search_key, split)
                )
            else:
                pending.append(
                    span._replace(floor=candidate.pop("impurity"), **candidate)
                )
        self.waiting = list(filter(self._can_win, pending))
        completed_keys = sorted(
            self._leaders.keys() - set(map(self._contest, self.waiting))
        )
        return [
            (search_key[0], self._leaders.pop(search_key))
            for search_key in completed_keys
        ]

    def _contest(self, span: Span) -> tuple[int, int]:
        return span.node, span.axis if self._per_feature else 0

    def _can_win(self, span: Span) -> bool:
        best_split = self._leaders.get(self._contest(span))
        if best_split is None or span.n_stored is None:
            return True
        return span.floor <= float(best_split.impurity) + cells.TOLERANCE * sum(
            best_split.sizes
        )


def _build_split(axis: int, candidate: dict) -> Split:
    left = candidate["below"]
    right = candidate["above"]
    impurity = exact_impurity(left[:-1]) + exact_impurity(right[:-1])
    threshold = midpoint(np.float64(candidate["low"]), np.float64(candidate["high"]))
    return Split(impurity, axis, float(threshold), left, right)
