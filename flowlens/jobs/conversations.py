"""Maintain a stored table with the latest sensor report per conversation.

Concurrent conversations have nearby ids, so the table is bucketed by id range and a batch rewrites
only a few buckets. Ranges map to buckets modulo `NUM_BUCKETS`, which bounds the bucket count.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, datediff, expr

from flowlens.functions.utc import is_on_utc_day, utc_day
from flowlens.operators.reports import latest_reports
from flowlens.schema import REPORT_SCHEMA
from flowlens.sources.stored import MergeTable, get_or_init_setting

NUM_BUCKETS = 1 << 14
DEFAULT_IDS_PER_BUCKET = 1 << 24
# A new table's buckets are sized to hold a day's reports, within these limits.
BUCKET_ROW_LIMITS = (5_000, 5_000_000)
# A stream's buckets are sized from its first micro-batch, within these limits.
SLICES_PER_BATCH = 16
SLICE_ROW_LIMITS = (1_000, 1_000_000)


def conversation_bucket(ids_per_bucket: int) -> Column:
    """Return an expression that maps `conversation_id` to its storage bucket."""
    return expr(f"pmod(conversation_id DIV {ids_per_bucket}L, {NUM_BUCKETS})")


def open_conversation_table(
    spark: SparkSession, path: str, like: DataFrame | None = None
) -> MergeTable:
    """Open the table at `path`. If it is new, size its buckets from the sample reports in `like`."""

    def compute_ids_per_bucket() -> int:
        return DEFAULT_IDS_PER_BUCKET if like is None else _estimate_ids_per_day(like)

    ids_per_bucket = get_or_init_setting(
        spark, path, "ids-per-bucket", compute_ids_per_bucket
    )
    return MergeTable(spark, path, REPORT_SCHEMA, conversation_bucket(ids_per_bucket))


def merge_daily_reports(reports_df: DataFrame, path: str) -> DataFrame:
    """Upsert reports into the table at `path`, one batch per UTC arrival day, and return the table.

    Each batch is identified by its day and a checksum of its report ids, so a rerun skips completed
    days but reprocesses any day with new reports. A late-arriving report never overwrites a newer
    one, so the merge is idempotent and independent of batch order.
    """
    table = open_conversation_table(reports_df.sparkSession, path, like=reports_df)
    checksum_expr = expr("abs(sum(cast(xxhash64(report_id) AS decimal(38, 0))))")
    days_df = reports_df.groupBy(utc_day("received_at")).agg(
        checksum_expr, collect_set(table.bucket)
    )
    for day, checksum, buckets in sorted(days_df.collect()):
        batch = reports_df.filter(is_on_utc_day("received_at", day))
        table.merge(
            batch,
            f"{day}-{int(checksum):x}",
            latest_reports,
            buckets,
            "conversation_id",
        )
    current_df = table.read()
    return current_df.select(
        "conversation_id", *current_df.drop("conversation_id").columns
    )


def ids_per_slice(batch: DataFrame) -> int:
    """Estimate the width of an id range that covers one slice of a micro-batch like `batch`.

    Id spacing is estimated from the interquartile range, which is robust to outliers.
    """
    ids_df = batch.select("conversation_id").distinct()
    n_ids, quartiles = ids_df.selectExpr(
        "count(*)", "percentile_approx(conversation_id, array(0.25, 0.75))"
    ).first()
    spacing = max(2 * (quartiles[1] - quartiles[0]) / n_ids, 1) if quartiles else 1
    n_conversations = min(
        max(n_ids / SLICES_PER_BATCH, SLICE_ROW_LIMITS[0]), SLICE_ROW_LIMITS[1]
    )
    return min(2**62, math.ceil(n_conversations * spacing))


def _estimate_ids_per_day(reports_df: DataFrame) -> int:
    """Estimate the width of an id range that covers about one day of reports."""
    day = utc_day("received_at")
    id_col = "conversation_id"
    n_reports, n_days, min_id, max_id = reports_df.agg(
        count("*"), datediff(F.max(day), F.min(day)) + 1, F.min(id_col), F.max(id_col)
    ).first()
    if n_reports < BUCKET_ROW_LIMITS[0]:
        return DEFAULT_IDS_PER_BUCKET
    rows_per_bucket = min(
        max(n_reports / n_days, BUCKET_ROW_LIMITS[0]), BUCKET_ROW_LIMITS[1]
    )
    return min(
        2**62, math.ceil(rows_per_bucket * max(1, (max_id - min_id) / n_reports))
    )
