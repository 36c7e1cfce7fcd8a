"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Sampling rates minimise relative entropy from a baseline of one copy per document, subject to each
source's target word count. They have the form `min(max_copies, exp(tilt * relative_size))`, where
`relative_size` is a document's normalized size and each source's `tilt` minimises the convex dual.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from flowlens.llm.frames import KeyedTable, apply_text_udf
from flowlens.llm.marks import with_marks
from flowlens.llm.words import string_bytes
from flowlens.operators.ordering import with_positions
from flowlens.runtime import BROADCAST_ROWS, checkpoint, collect_if_small

MAX_ITERATIONS = 100
# Relative tolerance between a source's expected and target word counts; rounding corrects the rest.
TOLERANCE = 1e-6

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


class SourceMixture(NamedTuple):
    """A sampling plan that specifies the number of copies of each document."""

    docs: KeyedTable
    decisions: DataFrame
    max_copies: int

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per document.

        Columns are `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies`.
        """
        return self.decisions.drop("key")

    def documents(self) -> DataFrame:
        """Return the original rows, each repeated `copies` times."""
        sampled = self.decisions.filter("copies > 0").selectExpr(
            "key", "copies AS mark"
        )
        marked = with_marks(self.docs.rows, sampled, self.max_copies)
        return marked.select("row", explode(array_repeat(lit(0), "mark"))).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> SourceMixture:
    """Allocate the corpus's total word count across `source` values in proportion to `weights`.

    `weights` is either a mapping from source to weight (0 if missing) or a function that receives
    the sources in code point order, nulls last. Each document is sampled at most `max_copies`
    times, and any resulting shortfall is redistributed to other sources. With `length_tilt` 1,
    documents are weighted equally in the entropy, so the rates of long documents change most.
    With 0, words are weighted equally and each source has a uniform rate.

    Rates are rounded up or down to copy counts so that each source misses its target by at most
    half its longest document. Ties between documents of equal length are broken deterministically
    by a hash of `doc_id` and `seed`. Null is treated as a regular source. Null or empty text has
    size 0, counts towards no target and is included once. Rows with null or duplicate IDs are
    treated as separate documents.
    """
    keyed = KeyedTable.of(docs, "doc_id", "text")
    sizes = keyed.rows.selectExpr(
        "key", "row.doc_id", "string(row.source) AS source", "row.text"
    )
    sizes = sizes.withColumn("size", apply_text_udf(_count_words, "bigint")).drop(
        "text"
    )
    hashed = checkpoint(sizes).withColumn("draw", xxhash64("key", lit(seed)))
    ranked = with_positions(hashed, ["source", "size", "draw", "key"], "place")
    cells = checkpoint(
        ranked.groupBy("source", "size").agg(
            count("*").alias("n"), F.min("place").alias("first")
        )
    )
    sources = _with_targets(_source_totals(cells), weights, max_copies)
    rates = _solve_sampling_rates(cells, sources, max_copies, length_tilt)
    allocations = rates.groupBy("number").applyInArrow(
        _round_allocations, f"{rates.schema.toDDL()}, n_rounded_up bigint"
    )
    join_key = struct("source", "size")
    is_rounded_up = col("place") - col("first") < col("n_rounded_up")
    sampling_plan = (
        ranked.withColumn("cell", join_key)
        .join(allocations.withColumn("cell", join_key).drop("source", "size"), "cell")
        .withColumn("copies", (floor("rate") + is_rounded_up.cast("int")).cast("int"))
        .select(
            "key", "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )
    )
    return SourceMixture(keyed, checkpoint(sampling_plan), max_copies)


def allocate_capped_shares(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over `limits` to uncapped entries."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        shares = np.where(
            is_capped,
            limits,
            (total - limits[is_capped].sum()) * weights / uncapped_weight,
        )
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = string_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return pa.array(
        np.diff(np.flatnonzero(is_boundary[:-1] & ~is_space).searchsorted(offsets))
    )


def _source_totals(cells: DataFrame) -> pa.Table:
    totals = cells.groupBy("source").agg(
        expr("sum(n * size) AS source_size"),
        expr(
            "coalesce(try_divide(sum(n * size), sum(n * sign(size))), 1) AS mean_size"
        ),
    )
    if (sources := collect_if_small(totals, BROADCAST_ROWS)) is None:
        raise ValueError(f"a mixture has at most {BROADCAST_ROWS} sources")
    return sources.sort_by("source").append_column(
        "number", [np.arange(sources.num_rows)]
    )


def _with_targets(sources: pa.Table, weights: Weights, max_copies: int) -> pa.Table:
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if not all(0 <= weight < math.inf for weight in source_weights):
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_shares(
        sizes.sum(), np.array(source_weights, float), max_copies * sizes.astype(float)
    )
    return sources.append_column("target", [targets])


def _solve_sampling_rates(
    cells: DataFrame, sources: pa.Table, max_copies: int, length_tilt: float
) -> DataFrame:
    """Solve for the `rate` of each (source, size) cell, using one aggregation per Newton step.

    Sources are disjoint, so the dual's Hessian is diagonal. Capping the rates makes the gradient
    non-smooth, so steps that leave the bracket around the root fall back to bisection.
    """
    relative_size = F.pow(col("size") / col("mean_size"), length_tilt)
    capped_rate = least(exp(col("tilt") * relative_size), lit(float(max_copies)))
    n_words = col("n") * col("size") * col("rate")
    slope = when(col("rate") < max_copies, n_words * relative_size).otherwise(0.0)

    def compute_rates(tilts: np.ndarray) -> DataFrame:
        state = sources.append_column("tilt", [tilts]).rename_columns(
            {"source": "name"}
        )
        state_df = broadcast(cells.sparkSession.createDataFrame(state))
        joined = cells.join(state_df, col("source").eqNullSafe(col("name"))).drop(
            "name"
        )
        return joined.withColumn(
            "rate", when(col("size") > 0, capped_rate).otherwise(1.0)
        )

    targets = sources["target"].to_numpy()
    sizes = sources["source_size"].to_numpy()
    tilts = np.select(
        [targets <= 0, targets >= max_copies * sizes], [-np.inf, np.inf], 0.0
    )
    free = np.flatnonzero(np.isfinite(tilts))
    # Bracket the root: at this tilt, even a one-word document reaches the source's mean rate.
    bound = (
        np.log(targets[free] / sizes[free])
        * sources["mean_size"].to_numpy()[free] ** length_tilt
    )
    low = np.minimum(2 * bound, 0)
    high = np.maximum(2 * bound, 0)
    for _ in range(MAX_ITERATIONS):
        sums = (
            compute_rates(tilts)
            .groupBy("number")
            .agg(F.sum(n_words), F.sum(slope))
            .toArrow()
        )
        _, expected, hessian = (
            c.to_numpy()[free] for c in sums.sort_by("number").columns
        )
        current = tilts[free]
        gradient = expected - targets[free]
        has_converged = np.abs(gradient) <= TOLERANCE * targets[free]
        if has_converged.all():
            return compute_rates(tilts)
        low = np.where(gradient < 0, current, low)
        high = np.where(gradient > 0, current, high)
        with np.errstate(all="ignore"):
            newton = current - gradient / hessian
        updated = np.where((low < newton) & (newton < high), newton, (low + high) / 2)
        tilts[free] = np.where(has_converged, current, updated)
    raise ArithmeticError(f"the rates did not settle in {MAX_ITERATIONS} iterations")


def _round_allocations(cells: pa.Table) -> pa.Table:
    """Round one source's rates by descending size, carrying the error over to shorter documents.

    `cells` has one row per distinct size, regardless of the number of documents in the source.
    """
    cells = cells.sort_by([("size", "descending")])
    counts, sizes, rates = (cells[name].to_numpy() for name in ("n", "size", "rate"))
    residual = cells["target"][0].as_py() - math.fsum(counts * sizes * rates)
    n_rounded_up = []
    fractions = (rates % 1).tolist()
    for n, size, fraction in zip(
        counts.tolist(), sizes.tolist(), fractions, strict=True
    ):
        residual += n * size * fraction
        n_rounded_up.append(min(max(round(residual / size), 0), n) if fraction else 0)
        residual -= n_rounded_up[-1] * size
    return cells.append_column("n_rounded_up", [n_rounded_up])
