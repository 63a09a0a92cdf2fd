"""DuckDB SQL equivalents of the exact (non-approximate) profiling and exploration queries."""

from rxmill.plans.defaults import (
    BASE_YEAR,
    DRUG,
    EXTRACT_YEARS,
    RAW_REGION,
    RAW_REGIONS,
    STUDY_YEAR,
)
from rxmill.plans.shared_sql import STUDY, VALID_MONTH, pct_change_sql, listing, rounded
from rxmill.schemas import LINE_COLUMNS, PRESCRIBING_ROWS_SCHEMA

_SUMS = (
    "CAST(sum(s.items) AS BIGINT) AS items, CAST(sum(s.cost) AS DECIMAL(22, 4)) AS cost"
)
_ONE_DRUG = f"(SELECT * FROM {STUDY} WHERE bnf_chemical_substance = '{DRUG}')"
_UNIT_COST = "CAST(sum(s.cost) * 10000 AS HUGEINT) / nullif(sum(s.items) * 10000, 0)"

PROFILE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{PRESCRIBING_ROWS_SCHEMA[name].dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count
    FROM prescribing_rows""" for name in LINE_COLUMNS)

_NUMERIC_COLUMNS = {
    "items": "items",
    "cost": "nic",
    "year": f"CASE WHEN {VALID_MONTH} THEN year_month[:4] END",
}

PROFILE_NUMERIC = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM prescribing_rows)"""
    for name, expr in _NUMERIC_COLUMNS.items()
)

EXPLORATION_SUMMARY = f"""
SELECT year, year_month, region_name, bnf_chemical_substance, {_SUMS} FROM {STUDY} s GROUP BY ALL
"""

ANNUAL_COST_BOX_STATS = f"""
WITH months AS (
    SELECT year, CAST(sum(cost) AS DECIMAL(30, 8)) AS cost FROM {STUDY} GROUP BY year, year_month
), boxes AS (
    SELECT year, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.5) AS q2,
        quantile_cont(cost, 0.75) AS q3
    FROM months GROUP BY year
)
SELECT year, count(*) AS month_count, min(cost)::DOUBLE AS min_cost, q1::DOUBLE AS q1_cost,
    q2::DOUBLE AS median_cost, q3::DOUBLE AS q3_cost, max(cost)::DOUBLE AS max_cost,
    least(min(cost) FILTER (inside), q1)::DOUBLE AS whisker_low,
    greatest(max(cost) FILTER (inside), q3)::DOUBLE AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_months
FROM (
    SELECT *, cost BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM months JOIN boxes USING (year)
) GROUP BY year, q1, q2, q3
"""

MONTHLY_BY_DRUG = (
    f"SELECT year_month, bnf_chemical_substance, {_SUMS} FROM {STUDY} s GROUP BY ALL"
)

TOP_DRUGS_IN_YEAR = f"""
SELECT bnf_chemical_substance, CAST(sum(s.items) AS BIGINT) AS items
FROM {STUDY} s WHERE year = {STUDY_YEAR} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

LEADING_DRUGS = f"""
SELECT *,
    row_number() OVER (ORDER BY items DESC, bnf_chemical_substance) <= 5 AS top_by_items,
    row_number() OVER (ORDER BY cost DESC, bnf_chemical_substance) <= 5 AS top_by_cost
FROM (SELECT bnf_chemical_substance, {_SUMS} FROM {STUDY} s GROUP BY ALL)
QUALIFY top_by_items OR top_by_cost
"""

DRIVER_MONTHLY_TRENDS = f"""
SELECT monthly.*, top_by_items, top_by_cost
FROM ({MONTHLY_BY_DRUG}) monthly JOIN ({LEADING_DRUGS}) leaders USING (bnf_chemical_substance)
"""


def _build_pivot_sql(measure: str, kind: str) -> str:
    region_filters = {
        region.lower().replace(" ", "_").replace("-", "_"): f"region_name = '{region}'"
        for region in RAW_REGIONS
    }
    region_filters["other_regions"] = f"region_name NOT IN {RAW_REGIONS}"
    pivot_columns = listing(
        f"CAST(sum({measure}) FILTER ({condition}) AS {kind}) AS {alias}"
        for alias, condition in region_filters.items()
    )
    return f"SELECT year, {pivot_columns} FROM {STUDY} GROUP BY year"


COST_BY_YEAR_AND_REGION = _build_pivot_sql("cost", "DECIMAL(22, 4)")

ITEMS_BY_YEAR_AND_REGION = _build_pivot_sql("items", "BIGINT")

_YEARLY_ITEMS = listing(
    f"CAST(sum(items) FILTER (year = {year}) AS BIGINT) AS items_{year}"
    for year in EXTRACT_YEARS
)

REGION_ITEMS_CHANGE_TABLE = f"""
SELECT *, {pct_change_sql(f"items_{STUDY_YEAR}", f"items_{BASE_YEAR}", half_even=True)} AS pct_change
FROM (SELECT region_name, {_YEARLY_ITEMS} FROM {STUDY} GROUP BY region_name)
"""

_YEARLY_COST = listing(
    rounded(f"sum(cost) FILTER (year = {year}) * 10000", "10000", 2, half_even=True)
    + f" AS cost_{year}"
    for year in EXTRACT_YEARS
)

REGION_COST_CHANGE_TABLE = f"""
SELECT *,
    {pct_change_sql(f"cost_{STUDY_YEAR} * 100", f"cost_{BASE_YEAR} * 100", half_even=True)} AS pct_change
FROM (SELECT region_name, {_YEARLY_COST} FROM {STUDY} GROUP BY region_name)
"""

DRUG_REGION_EXTREMES = f"""
SELECT bnf_chemical_substance,
    first(region_name ORDER BY cpi DESC, region_name) FILTER (cpi NOTNULL) AS highest_cpi_region,
    first(region_name ORDER BY cpi, region_name) FILTER (cpi NOTNULL) AS lowest_cpi_region,
    max(cpi) AS highest_cpi, min(cpi) AS lowest_cpi,
    first(region_name ORDER BY spend DESC, region_name) AS highest_spend_region,
    first(region_name ORDER BY spend, region_name) AS lowest_spend_region
FROM (
    SELECT bnf_chemical_substance, region_name, sum(cost) AS spend, {_UNIT_COST} AS cpi
    FROM {STUDY} s GROUP BY ALL
) GROUP BY ALL
"""

DRUG_REGION_ANNUAL_COST = f"""
SELECT year, CAST(sum(s.cost) AS DECIMAL(22, 4)) AS cost
FROM {_ONE_DRUG} s WHERE region_name = '{RAW_REGION}' GROUP BY year
"""

DRUG_MONTHLY_COST_ROUNDED = f"""
SELECT year_month,
    CAST({rounded("sum(cost) * 10000", "10000", 0, half_even=True)} AS BIGINT) AS cost_pounds
FROM {_ONE_DRUG} GROUP BY year_month
"""

DRUG_VOLUME_VS_CPI = f"""
SELECT year_month, {_SUMS}, {_UNIT_COST} AS mean_cost_item FROM {_ONE_DRUG} s GROUP BY year_month
"""

_DRUG_CELLS = f"""(
    SELECT year_month, {_UNIT_COST} AS cpi,
        CAST(sum(cost) * 10000 AS HUGEINT) * sign(sum(items)) AS top,
        abs(sum(items)) AS bottom
    FROM {_ONE_DRUG} s GROUP BY year_month, region_name
)"""

DRUG_MONTHLY_MEAN_CPI = f"""
SELECT year_month, count(cpi) AS region_count, avg(cpi) AS mean_cost_item
FROM {_DRUG_CELLS} GROUP BY year_month
"""

DRUG_CPI_HISTOGRAM = f"""
WITH cells AS (
    SELECT *, arg_min(c, cpi) OVER () AS low, arg_max(c, cpi) OVER () AS high
    FROM {_DRUG_CELLS} c WHERE cpi IS NOT NULL
), placed AS (
    SELECT CASE WHEN low.cpi = high.cpi THEN 11 ELSE least(20, 1
        + 20 * (top * low.bottom - low.top * bottom) * high.bottom
        // ((high.top * low.bottom - low.top * high.bottom) * bottom)) END AS place
    FROM cells
), bins AS (
    SELECT unnest(range(1, 21))::INTEGER AS bin,
        min(cpi) - if(min(cpi) = max(cpi), 0.5, 0) AS start,
        if(min(cpi) = max(cpi), 1, max(cpi) - min(cpi)) / 20 AS width
    FROM cells HAVING count(*) > 0
)
SELECT bin, start + width * (bin - 1) AS bin_low, start + width * bin AS bin_high,
    (SELECT count(*) FROM placed WHERE place = bin) AS frequency
FROM bins
"""

_REPORTS = {
    "profile_columns": PROFILE_COLUMNS,
    "profile_numeric": PROFILE_NUMERIC,
    "exploration_summary": EXPLORATION_SUMMARY,
    "top_drugs_in_year": TOP_DRUGS_IN_YEAR,
    "drug_region_annual_cost": DRUG_REGION_ANNUAL_COST,
    "drug_monthly_cost_rounded": DRUG_MONTHLY_COST_ROUNDED,
    "annual_cost_box_stats": ANNUAL_COST_BOX_STATS,
    "cost_by_year_and_region": COST_BY_YEAR_AND_REGION,
    "items_by_year_and_region": ITEMS_BY_YEAR_AND_REGION,
    "region_items_change_table": REGION_ITEMS_CHANGE_TABLE,
    "region_cost_change_table": REGION_COST_CHANGE_TABLE,
    "monthly_by_drug": MONTHLY_BY_DRUG,
    "driver_monthly_trends": DRIVER_MONTHLY_TRENDS,
    "drug_monthly_mean_cpi": DRUG_MONTHLY_MEAN_CPI,
    "drug_cpi_histogram": DRUG_CPI_HISTOGRAM,
    "drug_volume_vs_cpi": DRUG_VOLUME_VS_CPI,
    "drug_region_extremes": DRUG_REGION_EXTREMES,
}
_WIDTHS = {
    name: f"SELECT count(*) FROM (DESCRIBE {sql})" for name, sql in _REPORTS.items()
} | {
    f"region_{measure}_change_table": f"SELECT 2 + count(DISTINCT year) FROM {STUDY}"
    for measure in ("items", "cost")
}

EXPLORATION_REPORT_EXPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS row_count,"
    f" ({_WIDTHS[name]})::INTEGER AS column_count"
    for name, sql in _REPORTS.items()
)
