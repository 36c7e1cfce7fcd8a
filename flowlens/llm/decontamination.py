"""Detect exact and near-exact occurrences of benchmark items in a corpus.

Items are indexed in size-limited blocks. Each block's index is broadcast for one map-side scan of
the documents and then released. The search itself is implemented in `benchmark_index`.
"""

from collections.abc import Iterable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    octet_length,
    size,
    struct,
)

from flowlens.llm.benchmark_index import MATCHES_TYPE, BenchmarkIndex, Tolerance
from flowlens.llm.frames import (
    KeyedTable,
    materialize_sequentially,
    apply_text_udf,
    sanitize_text,
)
from flowlens.operators.ordering import with_running_totals
from flowlens.runtime import checkpoint, share

# Bytes of item text per block. The block's index uses about 50 times as much memory.
BLOCK_BYTES = 4 << 20
DEFAULT_TOLERANCE = Tolerance()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each row's `doc_id` and `matches`, the `item_id` and word `edits` of each item found.

    Every match is verified exactly, and verbatim items are always found. Case, punctuation and
    whitespace are ignored. Documents and items whose text is null or has no words never match.
    Rows with null or duplicate ids are treated as separate documents. A duplicated `item_id` is
    listed once per distinct edit distance at which its rows match.
    """
    keyed_docs = KeyedTable.of(docs, "doc_id", "text")
    matches = array_sort(array_distinct(flatten(collect_list("matches")))).alias(
        "matches"
    )
    leaks = (
        _find_leaks_by_block(keyed_docs, _split_into_blocks(benchmark), tolerance)
        .groupBy("key")
        .agg(matches)
    )
    joined = keyed_docs.rows.select("key", "row.doc_id").join(leaks, "key", "left")
    return joined.select("doc_id", coalesce("matches", array()).alias("matches"))


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the unmodified rows for which `find_leaks` finds no match.

    The last block is applied as a filter on the output scan, so a single block needs no extra scan.
    """
    *earlier_blocks, last_block = _split_into_blocks(benchmark)
    if earlier_blocks:
        keyed_docs = KeyedTable.of(docs, "doc_id", "text")
        docs = keyed_docs.without(
            _find_leaks_by_block(keyed_docs, earlier_blocks, tolerance)
        )
    with_matches = docs.select(
        struct("*").alias("row"),
        _matches_column(_broadcast_index(last_block, tolerance)),
    )
    return with_matches.filter(size("matches") == 0).select("row.*")


def _find_leaks_by_block(
    docs: KeyedTable, blocks: Iterable[DataFrame], tolerance: Tolerance
) -> DataFrame:
    """Return `key` and non-empty `matches` per document and block, using one index at a time."""

    def scan_blocks() -> Iterator[DataFrame]:
        for block in blocks:
            index = _broadcast_index(block, tolerance)
            yield docs.texts().select("key", _matches_column(index)).filter(
                size("matches") > 0
            )
            index.destroy()

    return materialize_sequentially(docs.rows.sparkSession, scan_blocks())


def _broadcast_index(block: DataFrame, tolerance: Tolerance) -> Broadcast:
    if not (0 <= tolerance.max_edit_percent <= 30 and 0 < tolerance.recall < 1):
        raise ValueError(
            "max_edit_percent must be from 0 to 30, and recall between 0 and 1"
        )
    return share(block.sparkSession, BenchmarkIndex(block.toArrow(), tolerance))


def _matches_column(index: Broadcast) -> Column:
    return apply_text_udf(lambda texts: index.value.search(texts), MATCHES_TYPE).alias(
        "matches"
    )


def _split_into_blocks(benchmark: DataFrame) -> list[DataFrame]:
    items = benchmark.select(
        expr("bigint(item_id) AS item_id"), sanitize_text().alias("text")
    )
    items = items.withColumn("bytes", octet_length("text").cast("bigint") + 1)
    total_bytes = items.select(F.sum("bytes")).first()[0] or 0
    if total_bytes <= BLOCK_BYTES:
        return [items]
    # Group items of similar size so that each block has few distinct window lengths to search.
    items = with_running_totals(items, ["bytes", "item_id"], {"so_far": "bytes"})
    items = checkpoint(
        items.withColumn("block", expr(f"(so_far - 1) DIV {BLOCK_BYTES}"))
    )
    return [
        items.filter(col("block") == i)
        for i in range((total_bytes - 1) // BLOCK_BYTES + 1)
    ]
