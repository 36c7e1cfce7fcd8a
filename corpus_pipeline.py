"""Convert raw documents to token files: filter by language, deduplicate, decontaminate, mix, tokenize.

Every stage returns an empty DataFrame for empty input. All stages except the last pass retained
rows through unchanged, including any extra columns, regardless of their names.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.loading import write_table
from flowlens.llm.decontamination import drop_contaminated_docs
from flowlens.llm.jaccard_join import find_similarity_clusters
from flowlens.llm.language_id import fit_language_model, filter_by_language_score
from flowlens.llm.mixing import mix_sources
from flowlens.llm.queries import cyclic_weights, export_and_summarize_tokens, read_table
from flowlens.llm.words import CHUNK_BYTES
from flowlens.runtime import configured, new_scratch_path
from flowlens.session import build_session
from flowlens.sources.filesystem import require_empty_folder

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `CHUNK_BYTES`, unless the session already sets a limit.

    Python workers are reused across stages and retain the memory allocated for their largest batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and keep documents in a known language.

    Drops null texts and texts without letters, or all rows if none is labelled. Rows with a null
    `lang` are excluded from training but still scored. Duplicate rows are scored individually.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows collapse to one. Texts without words are always kept.
    """
    return find_similarity_clusters(docs).representatives()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Each row is checked independently on its full text. Null and empty texts are kept.
    """
    return drop_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3. Copies keep their id.

    A null source sorts last. Texts without words are kept once, and duplicate rows count separately.
    """
    return mix_sources(docs, cyclic_weights).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token records to `folder` (default: under the shared folder) and return a summary.

    Writes one record per row, null ids last. A null or empty text yields only the end token id.
    """
    return export_and_summarize_tokens(docs, folder)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, with each stage reading the previous one's Parquet output.

    Stage outputs are written to `<output>/<stage name>` and token files to `<output>/tokens`.
    """
    output = output or new_scratch_path(spark, "corpus")
    require_empty_folder(spark, output)
    *preprocessing_stages, (export_name, export_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with configured(
        spark,
        {
            ARROW_BATCH_BYTES_KEY: spark.conf.get(
                ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES)
            )
        },
    ):
        for name, stage in preprocessing_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
        return write_table(
            export_stage(spark, docs, sf_dir, f"{output}/tokens"),
            f"{output}/{export_name}",
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the stages' tables and the token files"
    )
    args = parser.parse_args()
    summary_df = run(build_session("corpus pipeline"), args.data_dir, args.output)
    summary_df.selectExpr("count(*) AS n_records", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
