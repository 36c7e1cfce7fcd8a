"""Sensor traffic pipelines: upserts, scoring and retraining on reviewed conversations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.conversations import merge_daily_reports
from flowlens.jobs.retraining import compare_retrained
from flowlens.jobs.scoring import score_reports, train_and_save
from flowlens.operators.reports import build_reviewed_training_set
from flowlens.operators.splits import holdout_split
from flowlens.plans.datasets import holdout_rows
from flowlens.runtime import run_concurrently, new_scratch_path, snapshot
from flowlens.settings import MALWARE_TASK
from flowlens.sources.tables import (
    read_archived_flows,
    flow_reviews,
    read_sensor_reports,
)


def upsert_sensor_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert reports in daily batches into a table with the latest row per conversation."""
    output = output or new_scratch_path(spark, "merged-reports")
    return merge_daily_reports(
        read_sensor_reports(spark, data_dir), f"{output}/conversations"
    )


def score_sensor_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save both trees, then classify every report with the saved models."""
    output = output or new_scratch_path(spark, "sensor-scoring")
    train_and_save(read_archived_flows(spark, data_dir), f"{output}/models")
    return score_reports(
        read_sensor_reports(spark, data_dir), f"{output}/models", f"{output}/scored"
    )


def retrain_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the malware tree before and after retraining with reviewed conversations added."""

    def load_reviewed_split() -> DataFrame:
        reports_df = read_sensor_reports(spark, data_dir)
        reviews_df = flow_reviews(spark, data_dir)
        return holdout_split(
            snapshot(build_reviewed_training_set(reports_df, reviews_df)),
            "conversation_id",
        )

    load_archive_split = partial(holdout_rows, spark, data_dir, MALWARE_TASK)
    return compare_retrained(
        *run_concurrently(spark, load_archive_split, load_reviewed_split)
    )
