"""DuckDB SQL equivalents of the ingestion queries that do not require HTML or CSV parsing."""

from rxmill.plans.shared_sql import VALIDATED_LINES, STAGED

COMPLETED_MONTHS = (
    "SELECT DISTINCT site, year_month FROM download_log WHERE status = 'success'"
)

LANDING_LOG_RECONCILIATION = """
WITH successes AS (
    SELECT site, filename, file_size_bytes AS logged_bytes, true AS succeeded
    FROM download_log WHERE status = 'success'
    QUALIFY row_number() OVER (
        PARTITION BY site, filename ORDER BY downloaded_at DESC, file_size_bytes DESC NULLS LAST
    ) = 1
), logged AS (
    SELECT DISTINCT site, filename, true AS in_log FROM download_log
), landed AS (
    SELECT site, filename, strlen(content) AS actual_bytes FROM landed_files
)
SELECT site, filename, logged_bytes, actual_bytes,
    CASE
        WHEN succeeded AND actual_bytes IS NULL THEN 'missing_file'
        WHEN succeeded AND actual_bytes = logged_bytes THEN 'verified'
        WHEN succeeded THEN 'size_differs'
        WHEN actual_bytes IS NULL THEN 'never_landed'
        WHEN in_log THEN 'failed_leftover'
        ELSE 'unlogged'
    END AS state
FROM logged LEFT JOIN successes USING (site, filename) FULL JOIN landed USING (site, filename)
"""

STAGE_PRESCRIBING = f"SELECT * EXCLUDE (source_rows, last_landed_at) FROM {STAGED}"

STAGING_FUNNEL = f"""
SELECT count(*) AS rows_loaded,
    count(*) FILTER (verdict = 'incomplete') AS rows_incomplete,
    count(*) FILTER (verdict = 'bad_month') AS rows_bad_month,
    count(*) FILTER (verdict = 'unlisted') AS rows_unlisted,
    count(*) FILTER (verdict = 'retained') AS rows_retained,
    count(DISTINCT substance) FILTER (verdict = 'retained') AS drugs_found,
    (SELECT count(*) FROM {STAGED}) AS rows_staged
FROM {VALIDATED_LINES}
"""
