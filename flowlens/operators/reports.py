"""Deduplicate sensor reports and analyst reviews to the latest record per conversation."""

from pyspark.sql import DataFrame

from flowlens.functions.labels import binary_label
from flowlens.operators.features import cast_features, is_usable
from flowlens.operators.ordering import keep_latest
from flowlens.schema import MEASURE_COLUMNS

# Sort keys that put a conversation's latest report or review last; null timestamps sort first.
REPORT_ORDER = ("seen_at", "report_id")
REVIEW_ORDER = ("reviewed_at", "review_id")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per conversation, regardless of arrival order or duplicates."""
    return keep_latest(reports, ["conversation_id"], REPORT_ORDER)


def build_reviewed_training_set(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join the measures of each conversation's latest report, if usable, to its latest verdict."""
    labels_df = keep_latest(reviews, ["conversation_id"], REVIEW_ORDER).select(
        "conversation_id", binary_label("verdict").alias("malware")
    )
    usable_df = (
        latest_reports(reports)
        .filter(is_usable(MEASURE_COLUMNS))
        .select("conversation_id", *MEASURE_COLUMNS)
    )
    return cast_features(usable_df, MEASURE_COLUMNS).join(labels_df, "conversation_id")
