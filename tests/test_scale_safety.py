"""Tests for physical plans and fault tolerance under task retries."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from flowlens.operators.neighbors import tasks
from flowlens.operators.trees import cells, waves
from flowlens.plans import archive, neighbors, neighbors_sql, profiles, sampling, trees
from flowlens.runtime import checkpoint, scratch_table, get_shared_folder
from tests.expected import get_expected_reports
from tests.support import assert_rows_equal, run_sql, to_tuples


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "plan", [archive.label_from_path, archive.skip_first_row, sampling.stratified_split]
)
def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys, plan):
    physical_plan = get_physical_plan(plan(spark, sample_dir), capsys)
    assert not re.search(r"\bExchange|Window|Python|Arrow", physical_plan)


def test_malware_table_prunes_address_columns_and_pushes_down_filter(
    spark, sample_dir, capsys
):
    physical_plan = get_physical_plan(
        archive.malware_feature_table(spark, sample_dir), capsys
    )
    assert "address" not in physical_plan
    assert "StringEndsWith(source_file,.csv)" in physical_plan


def test_file_profile_reads_only_source_file_column(spark, sample_dir, capsys):
    physical_plan = get_physical_plan(profiles.file_profile(spark, sample_dir), capsys)
    assert set(re.findall("ReadSchema: (.*)", physical_plan)) == {
        "struct<source_file:string>"
    }


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    checkpointed_df = checkpoint(spark.range(3))
    with scratch_table(
        checkpointed_df.selectExpr("id", "id AS part"), "part"
    ) as scratch_dir:
        assert len(set(shared_dir.iterdir()) - paths_before) == 2
        assert spark.read.parquet(scratch_dir).count() == 3
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def fail_once(func):
    def flaky(*args, **kwargs):
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 2 == 0:
            raise OSError("lost by the test")
        return func(*args, **kwargs)

    return flaky


def test_results_are_correct_after_task_retries(spark, awkward_dir, monkeypatch):
    for module, name in (
        (cells, "unpack"),
        (waves, "unpack"),
        (tasks, "feature_matrix"),
    ):
        monkeypatch.setattr(module, name, fail_once(getattr(module, name)))
    tree_df = trees.app_tree_fit(spark, awkward_dir)
    knn_df = neighbors.knn_join(spark, awkward_dir)
    assert_rows_equal(tree_df, get_expected_reports(awkward_dir).app_tree_fit())
    assert_rows_equal(
        knn_df, to_tuples(run_sql(neighbors_sql.NEAREST_NEIGHBORS, awkward_dir))
    )
