"""Queries that run the corpus operators with production settings on tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, substring_index

from flowlens.llm.decontamination import find_leaks
from flowlens.llm.jaccard_join import find_similarity_clusters
from flowlens.llm.language_id import fit_language_model
from flowlens.llm.line_templates import drop_template_lines
from flowlens.llm.mixing import Source, mix_sources
from flowlens.llm.repeated_passages import remove_repeated_passages
from flowlens.llm.token_counts import read_vocabulary, with_token_counts
from flowlens.llm.token_records import read_token_records, write_token_records
from flowlens.llm.vector_search import find_nearest_vectors
from flowlens.llm.warc import build_capture_index, read_warc, write_warc
from flowlens.runtime import new_scratch_path

WORDPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `name` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def cyclic_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(WORDPIECE_MODEL_FILE, tokenizer_dir)
    )
    counts = with_token_counts(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_similarity_clusters(read_table(spark, data_dir, "documents")).classes()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the capture index."""
    output_dir = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    index = build_capture_index(read_warc(spark, output_dir))
    return index.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out"))
    model = fit_language_model(docs.filter(fold != 2))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "array_min(matches.edits) AS min_edits",
        "matches.item_id AS item_ids",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and summarize each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2("text", 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records and return a summary of each record."""
    return export_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def export_and_summarize_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token records, then read back each record's token offset, count and CRC."""
    output_dir = output or new_scratch_path(docs.sparkSession, "tokens")
    write_token_records(
        docs,
        output_dir,
        resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_records(docs.sparkSession, output_dir, packed=True).select(
        "doc_id",
        "start",
        expr("length(token_ids) DIV 4 AS n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    plan = mix_sources(read_table(spark, data_dir, "documents"), cyclic_weights).plan()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
