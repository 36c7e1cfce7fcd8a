"""Readers for the Parquet tables in a data folder, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.schema import ARCHIVE_SCHEMA, LISTING_SCHEMA, REPORT_SCHEMA, REVIEW_SCHEMA


def read_archived_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled archive, including each flow's source capture file and row number."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{data_dir}/flows.parquet")


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's file listing, including files with no flows."""
    return spark.read.schema(LISTING_SCHEMA).parquet(
        f"{data_dir}/capture_files.parquet"
    )


def read_sensor_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unlabelled reports of new traffic, which may include duplicate deliveries."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{data_dir}/sensor_flows.parquet")


def flow_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analysts' verdicts on conversations."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir}/flow_reviews.parquet")
