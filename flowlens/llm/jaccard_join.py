"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix are grouped, and length and positional filters prune
pairs of groups. Only the remaining candidates are expanded to member pairs and verified.

A cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
Members are therefore verified against two hubs per shingle first. All candidate pairs that still
span different components are then expanded, so no edge that could merge two clusters is missed.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from flowlens.llm.components import connected_components
from flowlens.llm.exchange import PACKED_RECORDS_SCHEMA, RecordExchange
from flowlens.llm.fingerprints import Fingerprints, RepeatedWindows
from flowlens.llm.frames import KeyedTable, Workspace, join_aggregate, apply_text_udf
from flowlens.llm.shingles import overlaps, packed_sets, shingle_sets
from flowlens.llm.words import bounds_of, run_bounds, mix64
from flowlens.runtime import checkpoint

_SHARED_SHINGLE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("token", "<u8"),
        ("bucket", "<u4"),
        ("size", "<i4"),
        ("count", "<i8"),
    ]
)


class SimilarityClusters(NamedTuple):
    """Connected components of the document similarity graph."""

    docs: KeyedTable
    labels: DataFrame

    def classes(self) -> DataFrame:
        """Return the cluster assignment of each row.

        Columns are `doc_id`, `n_shingles`, `component_id`, `component_size` and, if computed,
        `n_links`.
        """
        labelled = self.labels.join(self.docs.rows.select("key", "row.doc_id"), "key")
        components = labelled.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), count("*").alias("component_size")
        )
        joined = join_aggregate(labelled, components, "component")
        extra_cols = {"n_links"} & set(joined.columns)
        return joined.select(
            "doc_id", "n_shingles", "component_id", "component_size", *extra_cols
        )

    def representatives(self) -> DataFrame:
        """Return the original row with the smallest ID in each cluster."""
        return self.docs.without(self.labels.filter("key != component"))


def find_similarity_clusters(
    docs: DataFrame, width: int = 5, min_percent: int = 80, count_links: bool = False
) -> SimilarityClusters:
    """Cluster rows by linking pairs with a Jaccard similarity of at least `min_percent` percent.

    Similarity is computed on sets of `width`-word shingles. Text is split on ASCII whitespace and
    A-Z is lowercased. Text with fewer than `width` words forms a single shingle. Null or empty
    text has no shingles and matches nothing. Rows with null or duplicate IDs are treated as
    separate documents, and null IDs sort last.

    With `count_links`, `n_links` is the number of other rows each row matches directly. Identical
    sets are counted in aggregate, but every pair of near-duplicates must then be verified.
    """
    keyed = KeyedTable.of(docs, "doc_id", "text")
    with Workspace(docs.sparkSession) as workspace:
        join = _GroupedJoin(keyed, width, min_percent, workspace)
        if count_links:
            edges = workspace.store(join.all_links().drop("jaccard"))
            key_mapping = _with_link_counts(join.copies, edges)
            components = connected_components(edges, workspace)
        else:
            key_mapping, components = join.copies, _components_through_hubs(
                join, workspace
            )
        labels = key_mapping.join(
            components.toDF("original", "component"), "original", "left"
        )
        labels = labels.withColumn("component", coalesce("component", "original"))
        return SimilarityClusters(keyed, checkpoint(labels.drop("original")))


def find_similar_pairs(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the edges of `find_similarity_clusters` as `doc_id`, `earlier_id` and `jaccard`.

    Documents with identical shingle sets are paired only with the first, their canonical document.
    All edges between distinct sets are returned, so the output is quadratic in the size of a
    near-duplicate cluster.
    """
    keyed = KeyedTable.of(docs, "doc_id", "text")
    with Workspace(docs.sparkSession) as workspace:
        join = _GroupedJoin(keyed, width, min_percent, workspace)
        exact_matches = join.copies.filter("key != original").select(
            "key", "original", lit(1.0)
        )
        edges = checkpoint(join.all_links().union(exact_matches))
    ids = keyed.rows.select("key", "row.doc_id")
    edges_with_ids = edges.join(ids, "key").join(
        ids.toDF("other", "earlier_id"), "other"
    )
    return edges_with_ids.select("doc_id", "earlier_id", "jaccard")


class _GroupedJoin:
    """Materialized tables and processing steps for the grouped similarity join.

    `copies` maps each key to `original`, the canonical key of its shingle set. `members` maps each
    canonical key that could have a match to its `group`, identified by the smallest member key.
    """

    def __init__(
        self, docs: KeyedTable, width: int, min_percent: int, workspace: Workspace
    ):
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError("width must be positive and min_percent between 1 and 100")
        self._percent = min_percent
        self._store = workspace.store
        fingerprints = Fingerprints(
            docs.texts(), partial(shingle_sets, width), workspace
        )
        self.copies = self._store(_with_canonical_keys(fingerprints.documents))
        canonical = self.copies.filter("key = original").select("key")
        prefixes = self._store(
            _compute_prefixes(fingerprints, min_percent, workspace).join(
                canonical, "key", "left_semi"
            )
        )
        groups = prefixes.groupBy("signature").agg(
            F.min("key").alias("group"), count("*").alias("n_members")
        )
        grouped = join_aggregate(prefixes, groups, "signature")
        self.members = self._store(grouped.select("key", "group", "n_members"))
        self._groups = prefixes.join(self.members.filter("key = group"), "key")
        shingles = apply_text_udf(partial(packed_sets, width), "binary").alias(
            "shingles"
        )
        self._sets = self._store(docs.texts(self.members).select("key", shingles))

    def hub_pairs(self) -> DataFrame:
        """Pair each member with the hubs of its prefix shingles.

        A shingle's hubs are the sets with the fewest rarer shingles and the most higher-frequency
        ones, since these are the likely source of a near-duplicate cluster.
        """
        postings = _build_prefix_postings(self._groups)
        ranks = "place", "place - size"
        hub_exprs = (
            f"min(struct({rank} AS rank, size, group, place))" for rank in ranks
        )
        hubs = array(*map(expr, hub_exprs))
        hubs = postings.groupBy("token").agg(
            hubs.alias("hubs"), F.sum("n_members").alias("n")
        )
        hubs = hubs.filter("n > 1").selectExpr(
            "token", "explode(array_distinct(hubs)) AS other"
        )
        pairs = join_aggregate(postings, hubs, "token").filter(self._may_link())
        pairs = pairs.select("group", col("other.group").alias("other")).distinct()
        return (
            pairs.join(self.members, "group")
            .filter("key != other")
            .select("key", "other")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs that pass the filters and span different `components`."""
        members = self.members.join(components, "key", "left")
        component = coalesce("component", "key").alias("component")
        members = self._store(members.select("key", "group", component))
        group_components = members.select("group", "component").distinct()
        other_join_keys = ["other_group", "other_component"]
        return (
            self._group_pairs(members)
            .join(group_components, "group")
            .join(group_components.toDF(*other_join_keys), "other_group")
            .filter("component != other_component")
            .join(members, ["group", "component"])
            .join(members.toDF("other", *other_join_keys), other_join_keys)
            .selectExpr("greatest(key, other) AS key", "least(key, other) AS other")
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (`key`, `other`) pairs that meet the threshold, with their `jaccard` index."""
        joined = pairs.join(self._sets, "key").join(
            self._sets.toDF("other", "theirs"), "other"
        )
        overlap_udf = arrow_udf(overlaps, "bigint").asNondeterministic()
        counts = joined.select(
            "key",
            "other",
            expr("(length(shingles) DIV 8) + (length(theirs) DIV 8) AS sizes"),
            overlap_udf("shingles", "theirs").alias("shared"),
        )
        edges = counts.filter(f"100 * shared >= {self._percent} * (sizes - shared)")
        return edges.selectExpr("key", "other", "shared / (sizes - shared) AS jaccard")

    def all_links(self) -> DataFrame:
        """Return all edges between distinct sets, with the same schema as `verified`."""
        return self.verified(
            self.pairs_across(self.members.selectExpr("key", "key AS component"))
        )

    def _group_pairs(self, members: DataFrame) -> DataFrame:
        """Find candidate group pairs, probing only from outside each shingle's largest component.

        A group's `label` is its members' component, or null if they span multiple components.
        """
        label = expr(
            "if(min(component) = max(component), min(component), NULL) AS label"
        )
        labelled = self._groups.join(members.groupBy("group").agg(label), "group")
        postings = _build_prefix_postings(labelled, "label")
        # A matching pair's first common shingle falls in the smaller set's shorter indexing prefix.
        in_prefix = self._can_reach(col("size") - col("place"), 2 * col("size"))
        cross_component_tokens = (
            postings.groupBy("token", "label")
            .agg(
                count("*").alias("n"),
                F.min(when(in_prefix, col("size"))).alias("least"),
            )
            .groupBy("token")
            .agg(
                expr("max(struct(n, label)).label AS largest"),
                F.min("least").alias("least"),
                expr("count(*) > 1 OR count(label) = 0 AS is_contested"),
            )
            .filter("is_contested")
        )
        can_match = self._can_reach(expr("size - place"), expr("size + least"))
        postings = self._store(
            join_aggregate(postings, cross_component_tokens, "token").filter(can_match)
        )
        other_postings = postings.selectExpr(
            "token", "struct(place, group, size, label) AS other"
        )
        return (
            postings.filter("(label = largest) IS NOT TRUE")
            .join(other_postings, "token")
            .filter(expr("(label = other.label) IS NOT TRUE") & self._may_link())
            .select(least("group", "other.group"), greatest("group", "other.group"))
            .toDF("group", "other_group")
            .distinct()
        )

    def _may_link(self) -> Column:
        """Build the positional filter for a posting and `other`, assuming no rarer shared shingle."""
        max_overlap = expr("least(size - place, other.size - other.place)")
        return self._can_reach(max_overlap, expr("size + other.size"))

    def _can_reach(self, overlap: Column, total_size: Column) -> Column:
        return overlap * (100 + self._percent) >= total_size * self._percent


def _components_through_hubs(join: _GroupedJoin, workspace: Workspace) -> DataFrame:
    hub_edges = join.verified(join.hub_pairs()).drop("jaccard")
    components = connected_components(hub_edges, workspace)
    cross_edges = workspace.store(
        join.verified(join.pairs_across(components)).drop("jaccard")
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(components.union(cross_edges), workspace)


def _with_link_counts(key_mapping: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other rows with an identical or similar shingle set."""
    doc_counts = key_mapping.groupBy("original").agg(count("*").alias("n"))
    directed_edges = edges.selectExpr(
        "stack(2, key, other, other, key) AS (linked, original)"
    )
    neighbours = join_aggregate(directed_edges, doc_counts, "original").select(
        "linked", "n"
    )
    counts = (
        doc_counts.selectExpr("original", "n - 1 AS n")
        .union(neighbours)
        .groupBy("original")
    )
    return join_aggregate(
        key_mapping, counts.agg(F.sum("n").alias("n_links")), "original"
    )


def _with_canonical_keys(documents: DataFrame) -> DataFrame:
    canonical_keys = documents.groupBy("digest").agg(F.min("key").alias("first"))
    return join_aggregate(documents, canonical_keys, "digest").selectExpr(
        "key", "n AS n_shingles", "if(n > 0, first, key) AS original"
    )


def _build_prefix_postings(groups: DataFrame, *columns: str) -> DataFrame:
    """Return one row per group and prefix `token`; `place` counts the set's rarer shingles."""
    exploded = groups.select("*", posexplode("prefix").alias("index", "token"))
    position_expr = "n_unique + index AS place"
    return exploded.selectExpr(
        "token", "group", "n_members", "size", position_expr, *columns
    )


def _compute_prefixes(
    fingerprints: Fingerprints, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return the prefixes that contain a shingle shared with another document.

    Shingles unique to one document sort first and cannot match, so only their count is kept.
    """
    by_document = RecordExchange(_SHARED_SHINGLE_DTYPE, fingerprints.n_buckets)
    return by_document.gather(
        fingerprints.recurring(
            partial(_pack_shared_shingles, by_document), PACKED_RECORDS_SCHEMA
        ),
        partial(_compute_document_prefixes, min_percent),
        "key bigint, size bigint, n_unique bigint, prefix array<bigint>, signature binary",
        workspace,
    )


def _pack_shared_shingles(
    by_document: RecordExchange, found: RepeatedWindows
) -> pa.Table:
    buckets = by_document.bucket_of(mix64(found.key))
    columns = found.key, found.token, buckets, found.note, found.count
    return by_document.pack(
        np.rec.fromarrays(columns, dtype=_SHARED_SHINGLE_DTYPE).view(np.ndarray)
    )


def _compute_document_prefixes(min_percent: int, shared: np.ndarray) -> pa.Table:
    shared = shared.take(np.argsort(shared["key"]))
    offsets = run_bounds(shared["key"])
    sizes = shared["size"][offsets[:-1]].astype(np.int64)
    n_unique = sizes - np.diff(offsets)
    lengths = sizes * (100 - min_percent) // 100 + 1 - n_unique
    has_prefix = lengths > 0
    prefixes = [np.empty(0, np.uint64)]
    signatures = []
    for (start, end), size, length in zip(
        pairwise(offsets), sizes, lengths, strict=True
    ):
        if length > 0:
            tokens = shared["token"][start:end]
            counts = shared["count"][start:end]
            prefixes.append(tokens[np.lexsort((tokens, counts))[:length]])
            signatures.append(xxhash.xxh3_128_digest(prefixes[-1], seed=int(size)))
    tokens = np.concatenate(prefixes).view(np.int64)
    columns = {
        "key": shared["key"][offsets[:-1]][has_prefix],
        "size": sizes[has_prefix],
        "n_unique": n_unique[has_prefix],
        "prefix": pa.ListArray.from_arrays(bounds_of(lengths[has_prefix]), tokens),
        "signature": pa.array(signatures, pa.binary()),
    }
    return pa.table(columns)
