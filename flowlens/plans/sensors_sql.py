"""DuckDB SQL for the upserted sensor table: the latest report per conversation."""

LATEST_REPORTS = """
SELECT conversation_id, * EXCLUDE (conversation_id) FROM sensor_flows
QUALIFY row_number() OVER (
    PARTITION BY conversation_id ORDER BY seen_at DESC NULLS LAST, report_id DESC) = 1"""
