"""Tests for physical plans and fault tolerance under task failures."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowlens.llm import fingerprints, queries, queries_sql, token_records, warc
from flowlens.llm.decontamination import drop_contaminated_docs
from flowlens.llm.frames import Workspace, join_aggregate
from flowlens.llm.language_id import fit_language_model, filter_by_language_score
from flowlens.runtime import get_shared_folder
from tests.support import assert_rows_equal, configured, run_sql, to_tuples
from tests.test_scale_safety import fail_once, get_physical_plan

TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    with configured(spark, TINY_PARTITIONS_CONF):
        joined_df = join_aggregate(df, df.groupBy("key").agg(F.min("x")), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_token_counts_language_filter_and_decontamination_avoid_shuffle(
    spark, sample_dir, capsys
):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    filtered_df = filter_by_language_score(docs_df, fit_language_model(docs_df))
    clean_df = drop_contaminated_docs(
        docs_df, queries.read_table(spark, sample_dir, "benchmark")
    )
    for df in (filtered_df, clean_df, queries.token_counts(spark, sample_dir)):
        plan = get_physical_plan(df, capsys)
        assert re.findall(r"\(\d+\) (\w*(?:Exchange|Python))", plan) == [
            "ArrowEvalPython"
        ]
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_workspace_uses_shared_folder_and_cleans_up_on_exit(spark):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    with Workspace(spark) as workspace:
        file = Path(
            workspace.store(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert file.exists() and file.is_relative_to(shared_folder)
    assert not file.exists()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.repeated_passage_removal, queries_sql.WORDS_LEFT_BY_REPEATED_PASSAGES),
    ],
    ids=["archives", "passages"],
)
def test_results_are_correct_after_task_retries(
    spark, sample_dir, monkeypatch, query, sql
):
    for module, name in ((warc, "record_bytes"), (fingerprints, "_first_places")):
        monkeypatch.setattr(module, name, fail_once(getattr(module, name)))
    assert_rows_equal(query(spark, sample_dir), to_tuples(run_sql(sql, sample_dir)))


def test_token_writer_recovers_from_failure_before_index_write(
    spark, sample_dir, monkeypatch
):
    expected = to_tuples(queries.token_records(spark, sample_dir))
    monkeypatch.setattr(token_records, "bounds_of", fail_once(token_records.bounds_of))
    assert_rows_equal(queries.token_records(spark, sample_dir), expected)
