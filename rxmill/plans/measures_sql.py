"""DuckDB reference SQL for the dashboard measures."""

from rxmill.plans.defaults import (
    BASE_YEAR,
    PRICE_BREAK_YEAR,
    TARGET_YEAR,
    WAREHOUSE_YEARS,
)
from rxmill.plans.shared_sql import (
    DRUG_TOTALS,
    SUMMARY_COLUMNS,
    VALIDATED_LINES,
    MONTHLY_TOTALS,
    DENORMALIZED_FACTS,
    SUM_AGGREGATES,
    VOLUME_AND_COST_COLUMNS,
    YEARLY_TOTALS,
    pct_change_sql,
    listing,
    pence_to_pounds_sql,
    rounded,
    unit_cost,
    unit_cost_change_sql,
)

ANNUAL_YOY = f"""
SELECT t.year, {SUMMARY_COLUMNS}, {pct_change_sql("t.items", "old.items")} AS items_yoy_pct,
    {pct_change_sql("t.pence", "old.pence")} AS cost_yoy_pct, {unit_cost_change_sql("t", "old")} AS cpi_yoy_pct
FROM {YEARLY_TOTALS} t LEFT JOIN {YEARLY_TOTALS} old ON old.year = t.year - 1
"""

KPI_CARDS = f"""
SELECT comparison, current_year, base_year,
    CAST(t.items AS BIGINT) AS current_items, CAST(old.items AS BIGINT) AS base_items,
    {pence_to_pounds_sql("t.pence")} AS current_cost, {pence_to_pounds_sql("old.pence")} AS base_cost,
    {unit_cost("t")} AS current_cpi, {unit_cost("old")} AS base_cpi,
    {pct_change_sql("t.items", "old.items")} AS items_pct_change,
    {pct_change_sql("t.pence", "old.pence")} AS cost_pct_change,
    {unit_cost_change_sql("t", "old")} AS cpi_pct_change
FROM (
    SELECT 'previous_year', max(year), max(year) - 1 FROM {YEARLY_TOTALS}
    UNION ALL SELECT 'first_year', max(year), min(year) FROM {YEARLY_TOTALS}
) cards (comparison, current_year, base_year)
JOIN {YEARLY_TOTALS} t ON t.year = current_year LEFT JOIN {YEARLY_TOTALS} old ON old.year = base_year
"""

MONTHLY_MOM = f"""
SELECT t.year_month, {VOLUME_AND_COST_COLUMNS}, CAST(t.items - old.items AS BIGINT) AS items_change,
    {pence_to_pounds_sql("t.pence - old.pence")} AS cost_change,
    {pct_change_sql("t.items", "old.items")} AS items_pct_change,
    {pct_change_sql("t.pence", "old.pence")} AS cost_pct_change,
    t.month_index = max(t.month_index) OVER () AS is_latest
FROM {MONTHLY_TOTALS} t LEFT JOIN {MONTHLY_TOTALS} old ON old.month_index = t.month_index - 1
"""

ROLLING_AVERAGE_ITEMS = f"""
SELECT t.year_month, CAST(t.items AS BIGINT) AS total_items,
    CAST(count(*) AS INTEGER) AS months_present,
    {rounded("sum(span.items)", "count(*)", 2)} AS items_3m_avg
FROM {MONTHLY_TOTALS} t JOIN {MONTHLY_TOTALS} span ON t.month_index - span.month_index BETWEEN 0 AND 2
GROUP BY t.year_month, t.items
"""

_YEARLY_ITEMS = listing(
    f"CAST(sum(items) FILTER (year = {year}) AS BIGINT) AS items_{year}"
    for year in WAREHOUSE_YEARS
)

SEASONALITY_MATRIX = f"""
SELECT month, month_name, {_YEARLY_ITEMS} FROM {MONTHLY_TOTALS} GROUP BY ALL ORDER BY month
"""

SEASONAL_EXTREMES = f"""
SELECT year,
    first(year_month ORDER BY items DESC, month) AS peak_month, max(items)::BIGINT AS peak_items,
    first(year_month ORDER BY items, month) AS trough_month, min(items)::BIGINT AS trough_items
FROM {MONTHLY_TOTALS} GROUP BY year
"""

_PENCE_CHANGE = "coalesce(t.pence, 0) - coalesce(old.pence, 0)"

COST_CHANGE_ATTRIBUTION = f"""
WITH yearly AS (
    SELECT bnf_chemical_substance, year, {SUM_AGGREGATES}
    FROM prescriptions JOIN dates USING (date_id) JOIN drugs USING (drug_id) GROUP BY ALL
)
SELECT bnf_chemical_substance, {pence_to_pounds_sql("coalesce(old.pence, 0)")} AS base_cost,
    {pence_to_pounds_sql("coalesce(t.pence, 0)")} AS target_cost, {pence_to_pounds_sql(_PENCE_CHANGE)} AS cost_change,
    {unit_cost("old")} AS base_cpi, {unit_cost("t")} AS target_cpi,
    {unit_cost_change_sql("t", "old")} AS cpi_pct_change,
    {rounded(f"100 * ({_PENCE_CHANGE})", f"sum({_PENCE_CHANGE}) OVER ()", 1)}
        AS pct_of_national_change
FROM (FROM yearly WHERE year = {BASE_YEAR}) old
FULL JOIN (FROM yearly WHERE year = {PRICE_BREAK_YEAR}) t USING (bnf_chemical_substance)
"""

COST_CHANGE_BRIDGE = f"""
WITH yearly AS (
    SELECT bnf_chemical_substance, year, {SUM_AGGREGATES}
    FROM prescriptions JOIN dates USING (date_id) JOIN drugs USING (drug_id) GROUP BY ALL
), paired AS (
    SELECT bnf_chemical_substance, coalesce(old.pence, 0) AS old_pence,
        old.items AS old_items, nullif(t.items, 0) AS new_items,
        sum(old.items) OVER () AS all_old, coalesce(sum(t.items) OVER (), 0) AS all_new,
        {pence_to_pounds_sql("coalesce(old.pence, 0)")} AS base_cost,
        {pence_to_pounds_sql("coalesce(t.pence, 0)")} AS target_cost
    FROM (FROM yearly WHERE year = {BASE_YEAR}) old
    FULL JOIN (FROM yearly WHERE year = {TARGET_YEAR}) t USING (bnf_chemical_substance)
), steps AS (
    SELECT *,
        coalesce({rounded("old_pence * all_new", "100 * all_old", 2)}, target_cost) AS in_step,
        coalesce({rounded("old_pence * new_items", "100 * old_items", 2)}, target_cost) AS remixed
    FROM paired
)
SELECT bnf_chemical_substance, base_cost,
    CAST(in_step - base_cost AS DECIMAL(18, 2)) AS volume_effect,
    CAST(remixed - in_step AS DECIMAL(18, 2)) AS mix_effect,
    CAST(target_cost - remixed AS DECIMAL(18, 2)) AS price_effect, target_cost
FROM steps
"""

REGION_COST_BRIDGE = f"""
WITH cells AS (
    SELECT *, sum(items) OVER same_drug AS drug_items, sum(pence) OVER same_drug AS drug_pence,
        sum(items) OVER () AS all_items, sum(pence) OVER () AS all_pence
    FROM (
        SELECT region_name, drug_id, {SUM_AGGREGATES}
        FROM prescriptions JOIN regions USING (region_id) JOIN drugs USING (drug_id) GROUP BY ALL
    ) WINDOW same_drug AS (PARTITION BY drug_id)
), per_region AS (
    SELECT region_name, all_items, all_pence, CAST(sum(items) AS BIGINT) AS total_items,
        {pence_to_pounds_sql("sum(pence)")} AS total_cost_gbp,
        sum(coalesce({rounded("drug_pence * items", "100 * drug_items", 2)}, {pence_to_pounds_sql("pence")}))
            AS expected
    FROM cells GROUP BY 1, 2, 3
)
SELECT region_name, total_items,
    {rounded("all_pence * total_items", "100 * all_items", 2)} AS cost_at_national_cpi,
    CAST(expected - cost_at_national_cpi AS DECIMAL(18, 2)) AS mix_effect,
    CAST(total_cost_gbp - expected AS DECIMAL(18, 2)) AS price_effect, total_cost_gbp
FROM per_region
"""

DRUG_PRICE_SHIFTS = f"""
WITH monthly AS (
    SELECT bnf_chemical_substance, year_month, year * 12 + month AS month_index, {SUM_AGGREGATES}
    FROM prescriptions JOIN dates USING (date_id) JOIN drugs USING (drug_id) GROUP BY ALL
), spans AS (
    SELECT bnf_chemical_substance, t.year_month, near.month_index >= t.month_index AS is_after,
        {rounded("sum(near.pence)", "100 * sum(near.items)", 4, 22)} AS cpi
    FROM monthly t JOIN monthly near USING (bnf_chemical_substance)
    WHERE near.month_index - t.month_index BETWEEN -6 AND 5 GROUP BY 1, 2, 3 HAVING count(*) > 3
)
SELECT bnf_chemical_substance, year_month, old.cpi AS cpi_before, t.cpi AS cpi_after,
    {pct_change_sql("t.cpi * 10000", "old.cpi * 10000")} AS pct_change
FROM spans old JOIN spans t USING (bnf_chemical_substance, year_month)
WHERE t.is_after AND NOT old.is_after AND old.cpi > 0 AND t.cpi > 0
QUALIFY row_number() OVER (
    PARTITION BY bnf_chemical_substance
    ORDER BY (greatest(old.cpi, t.cpi) * 10000) / (least(old.cpi, t.cpi) * 10000) DESC, year_month
) = 1
"""

DRUG_EFFICIENCY = f"""
SELECT bnf_chemical_substance, CAST(items AS BIGINT) AS total_items,
    {rounded("100 * items", "all_items", 3)} AS pct_of_items,
    {rounded("100 * pence", "all_pence", 3)} AS pct_of_cost,
    {rounded("gap", "unit", 2)} AS gap_points,
    CASE
        WHEN unit = 0 THEN NULL
        WHEN gap * sign(unit) > abs(unit) THEN 'Cost Burden'
        WHEN gap * sign(unit) < -abs(unit) THEN 'Cost Efficient'
        ELSE 'Neutral'
    END AS classification
FROM (
    SELECT *, sum(items) OVER () AS all_items, sum(pence) OVER () AS all_pence,
        100 * (pence * all_items - items * all_pence) AS gap, all_items * all_pence AS unit
    FROM {DRUG_TOTALS}
)
"""

TOP_DRUGS_BY_CPI = f"""
SELECT bnf_chemical_substance, {SUMMARY_COLUMNS} FROM {DRUG_TOTALS} t WHERE items <> 0
ORDER BY pence / items DESC, 1 LIMIT 10
"""

DRUG_LEADERS = f"""
SELECT title, bnf_chemical_substance, {SUMMARY_COLUMNS}
FROM (
    SELECT *, unnest(['most_prescribed', 'most_costly', 'highest_cpi']) AS title,
        unnest([items, pence, pence / nullif(items, 0)]) AS score
    FROM {DRUG_TOTALS}
) t WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY score DESC, bnf_chemical_substance) = 1
"""

REGION_COST_PREMIUM = f"""
WITH per_region AS (
    SELECT region_name, {SUM_AGGREGATES} FROM prescriptions JOIN regions USING (region_id) GROUP BY ALL
)
SELECT region_name, {SUMMARY_COLUMNS}, {unit_cost_change_sql("t", "cheapest")} AS cpi_premium_pct
FROM (
    SELECT *, (SELECT arg_min(r, pence / items) FROM per_region r WHERE pence * items > 0) cheapest
    FROM per_region
) t
"""

REGION_LEADERS = f"""
WITH per_region AS (
    SELECT region_name, CAST(sum(items) AS BIGINT) AS total_items,
        coalesce(sum(items) FILTER (year = {BASE_YEAR}), 0) AS base,
        coalesce(sum(items) FILTER (year = {TARGET_YEAR}), 0) AS target,
        (target - base) / nullif(base, 0) AS growth
    FROM prescriptions JOIN dates USING (date_id) JOIN regions USING (region_id) GROUP BY 1
)
SELECT title, region_name, total_items, {pct_change_sql("target", "base")} AS items_pct_change
FROM (
    SELECT *, unnest(['highest_prescribing', 'fastest_growing', 'slowest_growing']) AS title,
        unnest([total_items, growth, -growth]) AS score
    FROM per_region
) WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY score DESC, region_name) = 1
"""

KEY_INFLUENCERS = """
WITH valued AS (
    SELECT unnest(['drug', 'region']) AS dimension,
        unnest([bnf_chemical_substance, region_name]) AS category, nic / items AS cpi
    FROM prescriptions JOIN regions USING (region_id) JOIN drugs USING (drug_id) WHERE items <> 0
), lifts AS (
    SELECT dimension, category, count(*) AS fact_rows, favg(cpi) AS mean_cpi_inside,
        (fsum(fsum(cpi)) OVER whole - fsum(cpi)) / nullif(sum(count(*)) OVER whole - count(*), 0)
            AS mean_cpi_outside,
        mean_cpi_inside - mean_cpi_outside AS cpi_lift
    FROM valued GROUP BY dimension, category WINDOW whole AS (PARTITION BY dimension)
)
SELECT *, row_number() OVER (
    PARTITION BY dimension ORDER BY round(cpi_lift, 11) DESC NULLS LAST, category
) AS influence_rank
FROM lifts
"""

DECOMPOSITION_TREE = f"""
SELECT level, bnf_chemical_substance, region_name, year, year_month, {VOLUME_AND_COST_COLUMNS}
FROM (
    SELECT 4 - bit_count(grouping(bnf_chemical_substance, region_name, year, year_month))::INTEGER
            AS level,
        bnf_chemical_substance, region_name, year, year_month, {SUM_AGGREGATES}
    FROM {DENORMALIZED_FACTS} GROUP BY ROLLUP (bnf_chemical_substance, region_name, year, year_month)
    HAVING count(*) > 0
) t
"""


def _largest_child_cte(level: int, column: str) -> str:
    return f"""level_{level} AS (
    SELECT * REPLACE ({column}::VARCHAR AS member) FROM level_{level - 1} WHERE {column} = (
        SELECT {column} FROM level_{level - 1} GROUP BY 1 ORDER BY sum(items) DESC, 1 LIMIT 1
    )
)"""


DRILL_PATH = f"""
WITH level_0 AS (SELECT *, 'Total' AS member FROM {DENORMALIZED_FACTS}),
{_largest_child_cte(1, "bnf_chemical_substance")}, {_largest_child_cte(2, "region_name")},
{_largest_child_cte(3, "year")}, {_largest_child_cte(4, "year_month")}
""" + " UNION ALL ".join(
    f"SELECT {n} AS level, member, sum(items)::BIGINT AS total_items FROM level_{n} GROUP BY member"
    for n in range(5)
)

FORECAST_VS_CURRENT_YEAR = f"""
WITH latest AS (
    SELECT region_id, CAST(year_month[:4] AS INTEGER) AS current_year,
        CAST(count(*) AS INTEGER) AS actual_months,
        sum(actual_items) * 100 AS items, CAST(sum(actual_nic) * 100 AS HUGEINT) AS cost
    FROM forecasts WHERE NOT is_forecast AND actual_items IS NOT NULL AND actual_nic IS NOT NULL
    GROUP BY 1, 2 QUALIFY current_year = max(current_year) OVER (PARTITION BY region_id)
), ahead AS (
    SELECT region_id, CAST(sum(items_forecast) * 100 AS HUGEINT) AS items,
        CAST(sum(nic_forecast) * 100 AS HUGEINT) AS cost
    FROM forecasts WHERE is_forecast GROUP BY 1
), fractions AS (
    SELECT region_id, current_year, actual_months, unnest(['items', 'cost', 'cpi']) AS measure,
        unnest([latest.items, latest.cost, latest.cost]) AS old_top,
        unnest([100, 100, latest.items]) AS old_bottom,
        unnest([ahead.items, ahead.cost, ahead.cost]) AS new_top,
        unnest([100, 100, ahead.items]) AS new_bottom
    FROM latest JOIN ahead USING (region_id)
)
SELECT region_id, measure, current_year, actual_months,
    {rounded("old_top", "old_bottom", 4, 22)} AS current_value,
    {rounded("new_top", "new_bottom", 4, 22)} AS forecast_value,
    {pct_change_sql("new_top * nullif(old_bottom, 0)", "old_top * new_bottom")} AS pct_change,
    if(pct_change < 0, '▼ ', '▲ ') || abs(pct_change) || '%' AS label
FROM fractions
"""

_INTERVAL_SUMS = listing(
    f"sum({measure}_{suffix}){filter_clause}::DECIMAL(18, 2) AS {measure}_{suffix}"
    for measure in ("items", "nic")
    for suffix in ("forecast", "lower", "upper")
    for filter_clause in ["" if suffix == "forecast" else " FILTER (label <> 'TOTAL')"]
)

DASHBOARD_FORECAST_TABLE = f"""
SELECT label, is_forecast, count(DISTINCT region_id) AS region_count,
    sum(actual_items)::BIGINT AS actual_items, sum(actual_nic)::DECIMAL(18, 2) AS actual_nic,
    {_INTERVAL_SUMS},
    {rounded("sum(f.nic_forecast) * 100", "sum(f.items_forecast) * 100", 4, 22)} AS forecast_cpi
FROM (
    SELECT year_month AS label, * FROM forecasts
    UNION ALL SELECT 'TOTAL', * FROM forecasts WHERE is_forecast
) f GROUP BY label, is_forecast
"""

FORECAST_OUTTURN = f"""
WITH arrived AS (
    SELECT region_id, year_month, {SUM_AGGREGATES} FROM prescriptions JOIN dates USING (date_id) GROUP BY ALL
), scored AS (
    SELECT region_id, unnest(['items', 'nic', 'cpi']) AS measure,
        unnest([
            items::DECIMAL(24, 4), {pence_to_pounds_sql("pence")}, {rounded("pence", "100 * items", 4, 22)}
        ]) AS actual,
        unnest([items_forecast, nic_forecast, cpi_forecast]) - actual AS error,
        actual < unnest([items_lower, nic_lower, cpi_lower]) AS below,
        actual > unnest([items_upper, nic_upper, cpi_upper]) AND NOT below AS above
    FROM forecasts JOIN arrived USING (region_id, year_month) WHERE is_forecast
)
SELECT region_id, measure, count(*) AS months_scored,
    {rounded("sum(error) * 10000", "10000 * count(*)", 4, 22)} AS mean_error,
    avg(100 * abs(error / nullif(actual, 0))) AS mean_ape,
    count(*) FILTER (below) AS months_below,
    count(*) FILTER (NOT below AND NOT above) AS months_within,
    count(*) FILTER (above) AS months_above
FROM scored WHERE actual IS NOT NULL GROUP BY region_id, measure
"""

PRACTICE_PRICE_SAVINGS = f"""
WITH cells AS (
    SELECT titled_region AS region_name, practice_code, year_month, substance,
        sum(items)::BIGINT AS units, sum(nic) AS cost,
        {rounded("sum(nic) * 10000", "10000 * sum(items)", 4)} AS price
    FROM {VALIDATED_LINES} WHERE verdict = 'retained' AND practice_code IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING units > 0 AND cost > 0
), compared AS (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY year_month, substance) AS benchmark
    FROM cells
), by_substance AS (
    SELECT region_name, practice_code, year_month[:4]::INTEGER AS year, substance,
        count(*) AS n, count(*) FILTER (price > benchmark) AS n_above,
        sum(units) AS units, sum(cost) AS cost,
        sum(if(price > benchmark, cost - units * benchmark, 0)) AS saving
    FROM compared GROUP BY 1, 2, 3, 4
)
SELECT region_name, practice_code, year, sum(n)::BIGINT AS cells,
    sum(n_above)::BIGINT AS cells_above, sum(units)::BIGINT AS total_items,
    sum(cost)::DECIMAL(22, 4) AS total_cost, sum(saving)::DECIMAL(22, 4) AS possible_saving,
    first(substance ORDER BY saving DESC, substance) FILTER (saving > 0) AS top_substance
FROM by_substance GROUP BY 1, 2, 3
"""

DRUG_SWITCH_SAVINGS = f"""
WITH classed AS (
    FROM {DENORMALIZED_FACTS} JOIN ({DRUG_EFFICIENCY}) USING (bnf_chemical_substance)
), burdens AS (
    SELECT year, region_name, bnf_chemical_substance, {SUM_AGGREGATES}
    FROM classed WHERE classification = 'Cost Burden' GROUP BY ALL
), alternatives AS (
    SELECT year, region_name, {SUM_AGGREGATES} FROM classed WHERE classification = 'Cost Efficient'
    GROUP BY ALL HAVING sum(items) > 0 AND sum(nic) > 0
)
SELECT year, region_name, bnf_chemical_substance, {VOLUME_AND_COST_COLUMNS},
    {rounded("a.pence", "100 * a.items", 4, 22)} AS alternative_cpi,
    {rounded("t.pence * a.items - t.items * a.pence", "1000 * a.items", 2)} AS saving_gbp
FROM burdens t LEFT JOIN alternatives a USING (year, region_name) WHERE t.items > 0
"""
