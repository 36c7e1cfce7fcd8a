"""Tests for the number of report scans when the saved trees are too large to broadcast."""

from pyspark.sql.functions import udf

from flowlens.jobs.scoring import score_reports, train_and_save
from flowlens.operators.trees.model import TreeModel
from flowlens.sources.tables import read_archived_flows, read_sensor_reports
from tests.support import assert_rows_equal, to_tuples


def test_scoring_with_large_trees_reads_each_report_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    models_dir = f"{tmp_path}/models"
    reports_df = read_sensor_reports(spark, awkward_dir)
    train_and_save(read_archived_flows(spark, awkward_dir), models_dir)
    expected = to_tuples(score_reports(reports_df, models_dir, f"{tmp_path}/broadcast"))
    read_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_reads(report_id):
        read_count.add(1)
        return report_id

    monkeypatch.setattr(TreeModel, "_has_at_most", lambda *_: False)
    instrumented_df = reports_df.withColumn("report_id", count_reads("report_id"))
    assert_rows_equal(
        score_reports(instrumented_df, models_dir, f"{tmp_path}/shuffled"), expected
    )
    assert read_count.value == reports_df.count()
