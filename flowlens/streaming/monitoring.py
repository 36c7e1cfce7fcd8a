"""Streaming aggregations of live traffic, updated when late reports arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.labels import binary_label
from flowlens.functions.sql import finite
from flowlens.functions.utc import utc_day, utc_hour
from flowlens.jobs.conversations import conversation_bucket, ids_per_slice
from flowlens.operators.columns import union_all
from flowlens.operators.features import cast_features
from flowlens.operators.ordering import keep_latest
from flowlens.operators.reports import REPORT_ORDER, REVIEW_ORDER
from flowlens.operators.trees.model import TreeModel
from flowlens.runtime import checkpoint
from flowlens.schema import BENIGN, MALWARE, MEASURE_COLUMNS
from flowlens.sources.stored import MergeTable, get_or_init_setting
from flowlens.streaming.common import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_reports,
    start,
)

_HOURLY_COUNTS = {
    "n_benign": f"prediction = {BENIGN}",
    "n_malware": f"prediction = {MALWARE}",
    "n_unscored": "prediction IS NULL",
}
_CONFUSION_CELLS = {
    f"n_{a}_{p}": (a, p) for a in (BENIGN, MALWARE) for p in (BENIGN, MALWARE)
}
_OUTCOME_SCHEMA = (
    "conversation_id bigint, "
    "report struct<seen_at: timestamp, report_id: bigint, prediction: int>, "
    "review struct<reviewed_at: timestamp, review_id: bigint, malware: int>"
)


def profile_daily(
    reports: DataFrame, output_dir: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the count, mean, standard deviation, min and max per measure and `seen_at` day."""
    table = daily_profile_table(reports.sparkSession, output_dir)
    keys = ["seen_day", "feature"]
    reports_with_day = reports.filter("seen_at IS NOT NULL").select(
        "report_id", utc_day("seen_at").alias("seen_day"), *MEASURE_COLUMNS
    )
    daily_stats = (
        cast_features(deduplicate_reports(reports_with_day), MEASURE_COLUMNS)
        .unpivot("seen_day", list(MEASURE_COLUMNS), "feature", "value")
        .filter(finite("value"))
        .groupBy(*keys)
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.merge(
            batch_df, batch_name, partial(keep_latest, keys=keys, order=["n_values"])
        )

    return start(daily_stats, upsert_batch, table.has, output_dir, options)


def daily_profile_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Open the output table of `profile_daily`, partitioned by year."""
    schema = (
        "seen_day date, feature string, n_values bigint, "
        "mean double, std double, min_value double, max_value double"
    )
    return MergeTable(spark, f"{output_dir}/table", schema, year("seen_day"))


def count_classes_hourly(
    reports: DataFrame,
    model: TreeModel,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain counts of benign, malware and unscored reports per sensor and hour."""
    table = hourly_class_counts_table(reports.sparkSession, output_dir)
    keys = ["sensor", "hour_start"]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _HOURLY_COUNTS)
        )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        count_exprs = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _HOURLY_COUNTS.items()
        ]
        table.merge(
            checkpoint(model.predict(batch_df).groupBy(*keys).agg(*count_exprs)),
            batch_name,
            sum_counts,
        )

    reports_with_hour = reports.filter("seen_at IS NOT NULL").select(
        "report_id", "sensor", utc_hour("seen_at").alias("hour_start"), *MEASURE_COLUMNS
    )
    return start(
        deduplicate_reports(reports_with_hour),
        upsert_batch,
        table.has,
        output_dir,
        options,
    )


def hourly_class_counts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Open the output table of `count_classes_hourly`, partitioned by month."""
    count_fields = ", ".join(f"{name} bigint" for name in _HOURLY_COUNTS)
    schema = f"sensor string, hour_start timestamp, {count_fields}"
    month = unix_date(trunc(utc_day("hour_start"), "month"))
    return MergeTable(spark, f"{output_dir}/table", schema, month)


def track_confusion(
    reports: DataFrame,
    reviews: DataFrame,
    model: TreeModel,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the confusion matrix of a malware decision tree against analysts' reviews.

    A stream-stream join would pair every report with every review and require a watermark.
    Instead, both streams upsert into one row per conversation, which holds its latest report and
    review. Each batch rewrites and re-aggregates only the affected buckets, each a small ID range.
    """
    spark = reports.sparkSession
    path, outcomes, bucket_counts = (
        f"{output_dir}/conversations",
        None,
        _bucket_counts_table(spark, output_dir),
    )

    def get_latest_outcomes(df: DataFrame) -> DataFrame:
        latest_exprs = (F.max(name).alias(name) for name in ("report", "review"))
        return df.groupBy("conversation_id").agg(*latest_exprs)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        nonlocal outcomes
        if outcomes is None:
            bucket_width = get_or_init_setting(
                spark, path, "ids-per-bucket", partial(ids_per_slice, batch_df)
            )
            outcomes = MergeTable(
                spark, path, _OUTCOME_SCHEMA, conversation_bucket(bucket_width)
            )
        report = when(isnotnull("report_id"), struct(*REPORT_ORDER, "prediction"))
        events = model.predict(batch_df).select(
            "conversation_id", report.alias("report"), "review"
        )
        outcomes.merge(events, batch_name, get_latest_outcomes)
        changed_buckets = outcomes.buckets_of(batch_name)
        count_exprs = [
            expr(
                f"count_if(review.malware = {actual} AND report.prediction = {predicted}) AS {cell}"
            )
            for cell, (actual, predicted) in _CONFUSION_CELLS.items()
        ]
        new_counts = (
            outcomes.read(changed_buckets)
            .groupBy(outcomes.bucket.alias("part"))
            .agg(*count_exprs)
        )
        bucket_counts.replace(
            bucket_counts.read()
            .filter(~col("part").isin(changed_buckets))
            .union(new_counts),
            batch_name,
        )

    review = struct(*REVIEW_ORDER, binary_label("verdict").alias("malware"))
    streams = [
        reports.select("conversation_id", *REPORT_ORDER, *MEASURE_COLUMNS),
        reviews.select("conversation_id", review.alias("review")),
    ]
    return start(
        union_all(streams),
        upsert_batch,
        bucket_counts.has,
        output_dir,
        options,
        has_state=False,
    )


def live_confusion_matrix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the four `track_confusion` cells as `actual`, `predicted` and `n_conversations`."""
    cell_structs = ", ".join(
        f"struct({actual} AS actual, {predicted} AS predicted, coalesce(sum({cell}), 0) AS n_conversations)"
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return (
        _bucket_counts_table(spark, output_dir)
        .read()
        .selectExpr(f"inline(array({cell_structs}))")
    )


def _bucket_counts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    schema = "part bigint, " + ", ".join(f"{cell} bigint" for cell in _CONFUSION_CELLS)
    return MergeTable(spark, f"{output_dir}/table", schema, expr("part DIV 4096"))
