"""DuckDB SQL equivalents of the forecasting queries that do not require a fitted model."""

from rxmill.plans.shared_sql import TOTAL_PENCE, STAGED, rounded

_REGION_MONTHS = """(
    SELECT DISTINCT region_id, make_date(year, month, 1) AS ds
    FROM prescriptions JOIN dates USING (date_id)
)"""

NATIONAL_MONTHLY_SERIES = f"""
SELECT year_month, CAST(year_month || '-01' AS DATE) AS ds, CAST(sum(s.items) AS BIGINT) AS items,
    CAST(sum(s.nic) AS DECIMAL(18, 2)) AS nic,
    {rounded(TOTAL_PENCE, "100 * sum(s.items)", 4, 22, half_even=True)} AS cpi
FROM {STAGED} s GROUP BY year_month ORDER BY year_month
"""

SERIES_TOO_SHORT = """
SELECT region_id, drug_id, measure,
    CAST(count(*) FILTER (measure <> 'cpi' OR items <> 0) AS INTEGER) AS observed_months
FROM (
    SELECT region_id, drug_id, items, unnest(['items', 'nic', 'cpi']) AS measure
    FROM prescriptions JOIN dates USING (date_id)
) GROUP BY ALL HAVING observed_months < 2
"""

FORECAST_CALENDAR = f"""
SELECT region_id, ds, false AS is_forecast FROM {_REGION_MONTHS}
UNION ALL
SELECT region_id, CAST(max(ds) + to_months(unnest(range(1, 13))) AS DATE), true
FROM {_REGION_MONTHS} GROUP BY region_id
"""

WALK_FORWARD_FOLDS = f"""
WITH cutoffs AS (
    SELECT region_id,
        max(ds) - CAST(unnest(range(180, max(ds) - min(ds) - 729, 180)) AS INTEGER) AS cutoff
    FROM {_REGION_MONTHS} GROUP BY region_id
)
SELECT region_id, cutoff, ds, if(ds <= cutoff, 'train', 'test') AS role,
    CAST(CASE WHEN ds > cutoff THEN ds - cutoff END AS INTEGER) AS horizon_days
FROM cutoffs JOIN {_REGION_MONTHS} months USING (region_id) WHERE ds <= cutoff + 180
"""
