"""DuckDB reference SQL for the standard reports."""

from rxmill.plans.defaults import BASE_YEAR, DRUG, TARGET_YEAR
from rxmill.plans.shared_sql import (
    GRAND_TOTALS,
    DRUG_TOTALS,
    SUMMARY_COLUMNS,
    MONTHLY_TOTALS,
    SUM_AGGREGATES,
    VOLUME_AND_COST_COLUMNS,
    YEARLY_TOTALS,
    pct_change_sql,
    pence_to_pounds_sql,
    rounded,
    unit_cost,
    unit_cost_change_sql,
)

_ONE_DRUG = f"""(
    SELECT * FROM prescriptions JOIN drugs USING (drug_id) WHERE bnf_chemical_substance = '{DRUG}'
)"""
_SHARES = f"""
    {rounded("100 * t.items", "whole.items", 2)} AS pct_of_total_items,
    {rounded("100 * t.pence", "whole.pence", 2)} AS pct_of_total_cost"""
_MEAN_MONTH = rounded("sum(pence)", "100 * count(*)", 2)

NATIONAL_TOTALS = f"""
SELECT {VOLUME_AND_COST_COLUMNS}, {unit_cost("t")} AS overall_mean_cost_per_item FROM {GRAND_TOTALS} t
"""

ANNUAL_SUMMARY = f"SELECT year, {SUMMARY_COLUMNS} FROM {YEARLY_TOTALS} t ORDER BY year"

ANNUAL_MEAN_MONTHLY_COST = f"""
SELECT year, {_MEAN_MONTH} AS mean_monthly_cost_gbp FROM {MONTHLY_TOTALS} GROUP BY year ORDER BY year
"""

ANNUAL_MONTHLY_COST_RANGE = f"""
SELECT year, {pence_to_pounds_sql("min(pence)")} AS min_monthly_cost, {pence_to_pounds_sql("max(pence)")} AS max_monthly_cost,
    {_MEAN_MONTH} AS mean_monthly_cost
FROM {MONTHLY_TOTALS} GROUP BY year ORDER BY year
"""

MONTHLY_SUMMARY = f"""
SELECT year_month, year, month_name, {SUMMARY_COLUMNS} FROM {MONTHLY_TOTALS} t ORDER BY year_month
"""

MONTHLY_COST_YOY = f"""
SELECT t.year_month, {pence_to_pounds_sql("t.pence")} AS current_cost, {pence_to_pounds_sql("old.pence")} AS prior_year_cost,
    {pence_to_pounds_sql("t.pence - old.pence")} AS cost_change, {pct_change_sql("t.pence", "old.pence")} AS pct_change
FROM {MONTHLY_TOTALS} t LEFT JOIN {MONTHLY_TOTALS} old ON old.month_index = t.month_index - 12
ORDER BY t.year_month
"""

TOP_DRUGS_BY_ITEMS = f"""
SELECT bnf_chemical_substance, {SUMMARY_COLUMNS} FROM {DRUG_TOTALS} t ORDER BY items DESC, 1 LIMIT 10
"""

TOP_DRUGS_BY_COST = f"""
SELECT bnf_chemical_substance, {SUMMARY_COLUMNS} FROM {DRUG_TOTALS} t ORDER BY pence DESC, 1 LIMIT 10
"""

DRUG_SHARES = f"""
SELECT bnf_chemical_substance, {SUMMARY_COLUMNS}, {_SHARES}
FROM (SELECT *, {{items: sum(items) OVER (), pence: sum(pence) OVER ()}} AS whole FROM {DRUG_TOTALS}) t
ORDER BY t.items DESC, 1
"""

TOP_DRUGS_ANNUAL_TREND = f"""
SELECT year, bnf_chemical_substance, {VOLUME_AND_COST_COLUMNS}
FROM (
    SELECT year, bnf_chemical_substance, {SUM_AGGREGATES}
    FROM prescriptions JOIN drugs USING (drug_id) JOIN dates USING (date_id) GROUP BY ALL
) t
SEMI JOIN (FROM {DRUG_TOTALS} ORDER BY items DESC, 1 LIMIT 5) chosen USING (bnf_chemical_substance)
ORDER BY year, total_items DESC, 2
"""

DRUG_CPI_VS_NATIONAL = f"""
SELECT bnf_chemical_substance, {SUMMARY_COLUMNS},
    {unit_cost_change_sql("t", "whole")} AS pct_above_below_national_avg
FROM (SELECT *, (SELECT a FROM {GRAND_TOTALS} a) AS whole FROM {DRUG_TOTALS}) t
ORDER BY t.items DESC, 1 LIMIT 10
"""

REGION_ANNUAL_SUMMARY = f"""
SELECT region_name, year, {SUMMARY_COLUMNS}
FROM (
    SELECT region_name, year, {SUM_AGGREGATES}
    FROM prescriptions JOIN dates USING (date_id) JOIN regions USING (region_id) GROUP BY ALL
) t ORDER BY 1, 2
"""

REGION_CHANGE = f"""
SELECT region_name,
    CAST(base_items AS BIGINT) AS items_{BASE_YEAR},
    CAST(target_items AS BIGINT) AS items_{TARGET_YEAR},
    {pct_change_sql("target_items", "base_items")} AS items_pct_change,
    {pence_to_pounds_sql("base_pence")} AS cost_{BASE_YEAR}, {pence_to_pounds_sql("target_pence")} AS cost_{TARGET_YEAR},
    {pct_change_sql("target_pence", "base_pence")} AS cost_pct_change
FROM (
    SELECT region_name,
        coalesce(sum(items) FILTER (year = {BASE_YEAR}), 0) AS base_items,
        coalesce(sum(items) FILTER (year = {TARGET_YEAR}), 0) AS target_items,
        coalesce(sum(nic) FILTER (year = {BASE_YEAR}), 0) * 100 AS base_pence,
        coalesce(sum(nic) FILTER (year = {TARGET_YEAR}), 0) * 100 AS target_pence
    FROM prescriptions JOIN dates USING (date_id) JOIN regions USING (region_id)
    WHERE year IN ({BASE_YEAR}, {TARGET_YEAR}) GROUP BY ALL
) ORDER BY items_pct_change DESC NULLS LAST, 1
"""

REGION_MONTHLY_SUMMARY = f"""
SELECT year_month, year, region_name, {SUMMARY_COLUMNS}
FROM (
    SELECT year_month, year, region_name, {SUM_AGGREGATES}
    FROM prescriptions JOIN dates USING (date_id) JOIN regions USING (region_id) GROUP BY ALL
) t ORDER BY year_month, region_name
"""

DRUG_SUMMARY = f"""
SELECT bnf_chemical_substance, {SUMMARY_COLUMNS}, {_SHARES}
FROM (
    SELECT max(bnf_chemical_substance) AS bnf_chemical_substance, {SUM_AGGREGATES},
        (SELECT a FROM {GRAND_TOTALS} a) AS whole
    FROM {_ONE_DRUG}
) t
"""

DRUG_ANNUAL_TREND = f"""
SELECT year, {SUMMARY_COLUMNS}
FROM (SELECT year, {SUM_AGGREGATES} FROM {_ONE_DRUG} JOIN dates USING (date_id) GROUP BY ALL) t ORDER BY 1
"""

DRUG_MONTHLY_TREND = f"""
SELECT year_month, {SUMMARY_COLUMNS}
FROM (SELECT year_month, {SUM_AGGREGATES} FROM {_ONE_DRUG} JOIN dates USING (date_id) GROUP BY ALL) t
ORDER BY 1
"""

DRUG_CPI_BY_REGION = f"""
SELECT region_name, {SUMMARY_COLUMNS}
FROM (SELECT region_name, {SUM_AGGREGATES} FROM {_ONE_DRUG} JOIN regions USING (region_id) GROUP BY ALL) t
ORDER BY mean_cost_per_item DESC NULLS LAST, 1
"""

FORECAST_OVERVIEW = """
SELECT region_id, year_month, actual_items, actual_nic, actual_cpi,
    CAST(f.items_forecast AS BIGINT) AS items_forecast, nic_forecast, cpi_forecast, is_forecast
FROM forecasts f ORDER BY 1, 2
"""

FORECAST_FORWARD = """
SELECT region_id, year_month, CAST(f.items_forecast AS BIGINT) AS items_forecast,
    CAST(items_lower AS BIGINT) AS items_lower_80, CAST(items_upper AS BIGINT) AS items_upper_80,
    nic_forecast, nic_lower AS nic_lower_80, nic_upper AS nic_upper_80,
    cpi_forecast, cpi_lower AS cpi_lower_80, cpi_upper AS cpi_upper_80
FROM forecasts f WHERE is_forecast ORDER BY 1, 2
"""

FORECAST_TOTALS = f"""
SELECT region_id, count(*) AS forecast_months,
    CAST(sum(items_forecast) AS BIGINT) AS total_forecast_items,
    CAST(sum(nic_forecast) AS DECIMAL(18, 2)) AS total_forecast_nic,
    {rounded("sum(nic_forecast) * 100", "sum(items_forecast) * 100", 4, 22)} AS avg_forecast_cpi
FROM forecasts WHERE is_forecast GROUP BY region_id
"""

FORECAST_FIT_ERROR = f"""
SELECT region_id, year_month, actual_items, CAST(items_forecast AS BIGINT) AS fitted_items,
    {rounded("items_miss * 10000", "actual_items * 100", 2)} AS items_abs_pct_error,
    actual_nic, nic_forecast AS fitted_nic,
    {rounded("nic_miss * 10000", "actual_nic * 100", 2)} AS nic_abs_pct_error
FROM (
    SELECT *, abs(actual_items - items_forecast) AS items_miss,
        CAST(abs(actual_nic - nic_forecast) AS DECIMAL(30, 2)) AS nic_miss
    FROM forecasts WHERE NOT is_forecast AND actual_items IS NOT NULL
) ORDER BY 1, 2
"""

_REPORTS = {
    "national_totals": NATIONAL_TOTALS,
    "annual_summary": ANNUAL_SUMMARY,
    "annual_mean_monthly_cost": ANNUAL_MEAN_MONTHLY_COST,
    "annual_monthly_cost_range": ANNUAL_MONTHLY_COST_RANGE,
    "monthly_summary": MONTHLY_SUMMARY,
    "monthly_cost_yoy": MONTHLY_COST_YOY,
    "top_drugs_by_items": TOP_DRUGS_BY_ITEMS,
    "top_drugs_by_cost": TOP_DRUGS_BY_COST,
    "drug_shares": DRUG_SHARES,
    "top_drugs_annual_trend": TOP_DRUGS_ANNUAL_TREND,
    "region_annual_summary": REGION_ANNUAL_SUMMARY,
    "region_change": REGION_CHANGE,
    "region_monthly_summary": REGION_MONTHLY_SUMMARY,
    "drug_summary": DRUG_SUMMARY,
    "drug_annual_trend": DRUG_ANNUAL_TREND,
    "drug_monthly_trend": DRUG_MONTHLY_TREND,
    "drug_cpi_by_region": DRUG_CPI_BY_REGION,
    "drug_cpi_vs_national": DRUG_CPI_VS_NATIONAL,
    "forecast_overview": FORECAST_OVERVIEW,
    "forecast_forward": FORECAST_FORWARD,
    "forecast_totals": FORECAST_TOTALS,
    "forecast_fit_error": FORECAST_FIT_ERROR,
}

ANALYSIS_REPORT_EXPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _REPORTS.items()
)
