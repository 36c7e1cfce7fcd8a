"""Test the corpus pipeline end to end, checking each stage's output and the token files."""

import corpus_pipeline
from flowlens.llm.token_records import read_token_records
from flowlens.runtime import create_local_dataframe
from tests.llm.made_up import documents, apply_random_edits, generate_text
from tests.support import to_tuples

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (n, generate_text(n, 100), "aa", "small" if n < 10 else "large") for n in range(40)
]
REJECTED_DOCS = [
    (50, None, "aa", None),
    (51, "12 34", None, "large"),
    (52, "жук и муха", None, None),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, apply_random_edits(CLEAN_DOCS[1][1], 1, 0), "aa", "large"),
    (None, CLEAN_DOCS[2][1], None, None),
]
CONTAMINATED_DOCS = [
    (
        70,
        f"{generate_text(70, 50)} {apply_random_edits(BENCHMARK_ITEM, 2, 0)}",
        "aa",
        "large",
    )
]


def write_data_folder(spark, data_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        spark, tmp_path, CLEAN_DOCS + REJECTED_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, *dirs):
            inputs.append(
                (
                    docs.columns,
                    sorted(to_tuples(docs.select(docs.columns[:4])), key=str),
                )
            )
            return stage(spark, docs, *dirs)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = to_tuples(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").orderBy("start")
    )

    columns, (_, language_filtered, deduplicated, decontaminated, mixed) = zip(
        *inputs, strict=True
    )
    assert all(names == columns[0] for names in columns)
    assert language_filtered == sorted(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS, key=str
    )
    assert deduplicated == sorted(CLEAN_DOCS + CONTAMINATED_DOCS, key=str)
    assert decontaminated == sorted(CLEAN_DOCS, key=str)
    assert [
        sum(row[3] == source for row in mixed) for source in ("large", "small")
    ] == [13, 27]
    assert [row[0] for row in output_rows] == sorted(row[0] for row in mixed)
    assert read_token_records(spark, f"{data_dir}/out/tokens").count() == len(mixed)


def test_handles_empty_corpus_and_restores_session_config(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_KEY, None) is None
