"""DuckDB reference SQL for the streaming aggregations after all input rows are processed."""

from rxmill.plans.shared_sql import STAGED

STREAM_STAGED_TOTALS = f"SELECT * FROM {STAGED}"

STREAM_DOWNLOAD_STATUS = """
SELECT site, year_month, count(*) AS attempts,
    count(*) FILTER (status <> 'success') AS failures,
    bool_or(status = 'success') AS completed,
    min(downloaded_at) FILTER (status = 'success') AS first_success_at,
    max(downloaded_at) AS last_attempt_at
FROM download_log GROUP BY ALL
"""
