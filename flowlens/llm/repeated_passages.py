"""Exact deduplication of word windows using sharded Aho-Corasick automata.

The number of repeated passages grows with the corpus, so scanning every document in every shard
would be quadratic. Instead, window fingerprints identify the shards that may contain a document's
passages, and the document is routed only to those. The automata then match on the actual text.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.llm.exchange import PACKED_RECORDS_SCHEMA, RecordExchange
from flowlens.llm.fingerprints import Fingerprints, RepeatedWindows, HashedWindows
from flowlens.llm.frames import (
    KeyedTable,
    Workspace,
    join_aggregate,
    choose_partition_count,
    sanitize_text,
)
from flowlens.llm.passage_automata import SPANS_SCHEMA, Shard
from flowlens.llm.words import (
    TokenizedTexts,
    chunks,
    merge_spans,
    concat_ranges,
    run_bounds,
    mix64,
    window_hashes,
)
from flowlens.operators.arrays import positions_in_runs
from flowlens.runtime import checkpoint

# Long documents are shuffled to shards in segments of this many windows.
STRETCH_WINDOWS = 1_024
# Target number of candidate duplicate segments per shard, excluding their source segments.
SHARD_STRETCHES = 256
SHARDS_PER_TASK = 8

_REPEAT_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("source", "<i8"),
        ("bucket", "<u4"),
        ("start", "<i4"),
        ("shift", "<i4"),
    ]
)


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove from `text` every word covered by a `width`-word window that also occurs earlier.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the document. Duplicates
    are detected on the original input. `text` is replaced by the remaining words joined with single
    spaces, and null text becomes empty. Adds `n_words` and `n_removed`, overwriting any existing
    columns with those names. All rows are preserved. Rows with null or duplicate ids are treated
    as separate documents, so a duplicate row counts as repeated text.
    """
    if width < 1:
        raise ValueError("a window has at least one word")
    keyed = KeyedTable.of(docs, "doc_id", "text")
    spans = _find_repeated_spans(keyed, width)
    spans = spans.groupBy("key").agg(collect_set(struct("start", "end")).alias("spans"))
    passthrough = col("row").withField("text", lit("")).alias("row")
    text = sanitize_text("row.text").alias("text")
    with_spans = keyed.rows.join(spans, "key", "left").select(
        passthrough, text, "spans"
    )
    schema = (
        with_spans.select("row", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col(name))
    return (
        with_spans.mapInArrow(_remove_spans, schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_repeated_spans(docs: KeyedTable, width: int) -> DataFrame:
    """Return the `key`, `start` and `end` of each word span to remove. Spans may overlap."""
    with Workspace(docs.rows.sparkSession) as workspace:
        routes, n_shards = _route_segments_to_shards(
            workspace.store(_find_candidate_runs(docs, width, workspace))
        )
        routes = workspace.store(routes)
        segment_schema = routes.select(
            "key", inline("routes"), lit("").alias("text")
        ).schema
        spans = workspace.store(
            docs.texts(routes)
            .join(routes, "key")
            .mapInArrow(partial(_extract_segments, width), segment_schema)
            .repartitionById(
                choose_partition_count(workspace.spark, n_shards, SHARDS_PER_TASK),
                "shard",
            )
            .groupBy("shard")
            .applyInArrow(
                lambda table: Shard(table, width, STRETCH_WINDOWS).repeats(),
                from_arrow_schema(SPANS_SCHEMA),
            )
        )
        unverified = spans.where("window IS NOT NULL")
        position = struct("key", "start")
        earliest = unverified.groupBy("window").agg(F.min(position).alias("earliest"))
        resolved = join_aggregate(unverified, earliest, "window").where(
            position > col("earliest")
        )
        verified = spans.where("window IS NULL").drop("window")
        return checkpoint(verified.union(resolved.select(verified.columns)))


def _find_candidate_runs(
    docs: KeyedTable, width: int, workspace: Workspace
) -> DataFrame:
    """Return the `runs` of matching window fingerprints for each (segment, source segment) pair."""
    fingerprints = Fingerprints(docs.texts(), partial(_windows, width), workspace)
    by_document = RecordExchange(_REPEAT_DTYPE, fingerprints.n_buckets)
    runs = by_document.gather(
        fingerprints.recurring(
            partial(_pack_repeats, by_document), PACKED_RECORDS_SCHEMA
        ),
        _runs,
        "key bigint, start int, length int, source bigint, source_start int",
        workspace,
    )
    first, source_first = (
        col(c) - col(c) % STRETCH_WINDOWS for c in ("start", "source_start")
    )
    pairs = runs.groupBy(
        "key", first.alias("first"), "source", source_first.alias("source_first")
    )
    return pairs.agg(
        expr("collect_list(struct(start, length, source, source_start)) AS runs")
    )


def _route_segments_to_shards(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's segment-to-shard assignments and the number of shards.

    Duplicates of a segment are co-located in one shard, but heavily duplicated segments are salted
    across several. The source segment's routes are then split across rows to bound the row size.
    """
    source_cols = ["source", "source_first"]
    n_shards = max(math.ceil(pairs.count() / SHARD_STRETCHES), 1)
    salt_counts = pairs.groupBy(source_cols).agg(
        ceil(count("*") / SHARD_STRETCHES).alias("n_salts")
    )
    salt = pmod(xxhash64("key", "first"), "n_salts")
    shard = pmod(xxhash64(*source_cols, "salt"), lit(n_shards)).cast("int")
    duplicate_sql = "key, first, runs, 0L"
    source_sql = f"source, source_first, NULL, salt DIV {SHARD_STRETCHES}"
    segments = (
        join_aggregate(pairs, salt_counts, *source_cols)
        .withColumn("salt", salt)
        .withColumn("shard", shard)
        .selectExpr(
            "shard",
            f"stack(2, {duplicate_sql}, {source_sql}) AS (key, first, runs, bundle)",
        )
        .groupBy("key", "bundle", "shard", "first")
        .agg(flatten(collect_list("runs")).alias("runs"))
    )
    routes = collect_list(struct("shard", "first", "runs")).alias("routes")
    return segments.groupBy("key", "bundle").agg(routes).drop("bundle"), n_shards


def _windows(width: int, texts: pa.Array) -> HashedWindows:
    words = TokenizedTexts.split(texts)
    sizes = np.maximum(words.sizes - width + 1, 0)
    hashes = window_hashes(words.hashes(), width)[
        concat_ranges(words.bounds[:-1], sizes)
    ]
    return HashedWindows(sizes, hashes, positions_in_runs(sizes))


def _pack_repeats(by_document: RecordExchange, found: RepeatedWindows) -> pa.Table:
    buckets = by_document.bucket_of(mix64(found.key))
    columns = (
        found.key,
        found.first_key,
        buckets,
        found.note,
        found.first_note - found.note,
    )
    repeats = np.rec.fromarrays(columns, dtype=_REPEAT_DTYPE).view(np.ndarray)
    is_first = (found.key == found.first_key) & (found.note == found.first_note)
    return by_document.pack(repeats[~is_first])


def _runs(repeats: np.ndarray) -> pa.Table:
    """Merge consecutive window matches into runs, split at segment boundaries on either side."""
    repeats = repeats.take(np.lexsort((repeats["start"], repeats["key"])))
    starts = repeats["start"]
    source_starts = repeats["start"] + repeats["shift"]
    bounds = run_bounds(
        *(repeats[name] for name in ("key", "source", "shift")),
        starts - np.arange(len(starts)),
        starts // STRETCH_WINDOWS,
        source_starts // STRETCH_WINDOWS,
    )
    columns = {
        "key": repeats["key"][bounds[:-1]],
        "start": starts[bounds[:-1]],
        "length": np.diff(bounds).astype(np.int32),
        "source": repeats["source"][bounds[:-1]],
        "source_start": source_starts[bounds[:-1]],
    }
    return pa.table(columns)


def _extract_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in chunks(batch)):
        words = TokenizedTexts.split(chunk["text"])
        all_routes = chunk["routes"].flatten()
        all_doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["routes"].value_lengths()
        )
        for offset in range(0, len(all_routes), SHARD_STRETCHES):
            routes = pa.RecordBatch.from_struct_array(
                all_routes[offset : offset + SHARD_STRETCHES]
            )
            doc_indices = all_doc_indices[offset : offset + len(routes)]
            starts = routes["first"].to_numpy()
            sizes = np.minimum(
                words.sizes[doc_indices] - starts, STRETCH_WINDOWS + width - 1
            )
            texts = words.joined(
                concat_ranges(words.bounds[doc_indices] + starts, sizes), sizes
            )
            keys = chunk["key"].take(doc_indices)
            yield routes.add_column(0, "key", keys).append_column("text", texts)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in chunks(batch)):
        words = TokenizedTexts.split(chunk["text"])
        doc_offsets = np.repeat(
            words.bounds[:-1], chunk["spans"].value_lengths().fill_null(0)
        )
        spans = chunk["spans"].flatten()
        starts, ends = merge_spans(
            *(doc_offsets + field.to_numpy() for field in spans.flatten())
        )
        keep_indices = np.delete(
            np.arange(len(words.codes)), concat_ranges(starts, ends - starts)
        )
        sizes = np.diff(keep_indices.searchsorted(words.bounds))
        counts = {"n_words": words.sizes, "n_removed": words.sizes - sizes}
        yield pa.record_batch(
            {"row": chunk["row"], "text": words.joined(keep_indices, sizes), **counts}
        )
