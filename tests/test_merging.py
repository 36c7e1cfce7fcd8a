"""Tests for the shuffle cost of merging late-arriving reports into the conversation table."""

from flowlens.jobs.conversations import merge_daily_reports
from flowlens.runtime import create_local_dataframe
from flowlens.schema import REPORT_SCHEMA
from tests import made_up
from tests.support import assert_rows_equal, count_shuffle_records


def test_late_report_does_not_shuffle_unaffected_conversations(spark, tmp_path):
    report = made_up.reports()[0]

    def merge(report_ids):
        rows = (
            report | {"conversation_id": key, "report_id": n}
            for key, n in report_ids.items()
        )
        reports_df = create_local_dataframe(
            spark, (row.values() for row in rows), REPORT_SCHEMA
        )
        return merge_daily_reports(reports_df, str(tmp_path))

    initial = {n: n for n in range(2000)}
    late = {7: 5000, 2500: 5001}
    merge(initial)
    assert count_shuffle_records(spark, lambda: merge(late)) < 100
    assert_rows_equal(
        merge(late).select("conversation_id", "report_id"), (initial | late).items()
    )
