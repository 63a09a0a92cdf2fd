"""Building blocks of the DuckDB statements against which the queries are tested.

DuckDB divides decimals as doubles, so ratios are rounded in whole numbers, with money in pence.
"""

from collections.abc import Iterable

ITEMS = "sum(items)"
TOTAL_PENCE = "CAST(sum(nic) * 100 AS HUGEINT)"


def rounded(
    numerator: str,
    denominator: str,
    places: int,
    precision: int = 18,
    half_even: bool = False,
) -> str:
    """SQL for the exact quotient of two whole numbers, rounded once; null at a zero divisor."""
    top = f"CAST({numerator} AS HUGEINT)"
    bottom = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    twice = f"(2 * {10**places} * abs({top}))"
    units = f"(({twice} + abs({bottom})) // (2 * abs({bottom})))"
    if half_even:
        units = f"({units} - CAST({twice} % (4 * abs({bottom})) = abs({bottom}) AS INTEGER))"
    signed = f"CAST(sign({top}) * sign({bottom}) * {units} AS DECIMAL(30, 0))"
    return (
        f"CAST({signed} * {10**-places:.{places}f} AS DECIMAL({precision}, {places}))"
    )


def pct_change_sql(new: str, old: str, half_even: bool = False) -> str:
    """SQL for the percentage change between two whole numbers, to one place."""
    return rounded(f"100 * (({new}) - ({old}))", old, 1, half_even=half_even)


def unit_cost(row: str) -> str:
    """SQL for the cost per item of a table alias that has ``pence`` and ``items``."""
    return rounded(f"{row}.pence", f"100 * {row}.items", 2)


def unit_cost_change_sql(new: str, old: str) -> str:
    """SQL for the percentage change in unrounded cost per item between two such aliases."""
    return pct_change_sql(
        f"{new}.pence * nullif({old}.items, 0)", f"{old}.pence * {new}.items"
    )


def pence_to_pounds_sql(pence: str) -> str:
    """SQL for an amount of pence as money."""
    return f"CAST(CAST({pence} AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2))"


def listing(parts: Iterable[str]) -> str:
    """Several select items as one."""
    return ", ".join(parts)


SUM_AGGREGATES = f"{ITEMS} AS items, {TOTAL_PENCE} AS pence"
VOLUME_AND_COST_COLUMNS = f"CAST(t.items AS BIGINT) AS total_items, {pence_to_pounds_sql('t.pence')} AS total_cost_gbp"
SUMMARY_COLUMNS = f"{VOLUME_AND_COST_COLUMNS}, {unit_cost('t')} AS mean_cost_per_item"

GRAND_TOTALS = f"(SELECT {SUM_AGGREGATES} FROM prescriptions)"
YEARLY_TOTALS = f"(SELECT year, {SUM_AGGREGATES} FROM prescriptions JOIN dates USING (date_id) GROUP BY ALL)"
MONTHLY_TOTALS = f"""(
    SELECT year_month, year, month, month_name, year * 12 + month AS month_index, {SUM_AGGREGATES}
    FROM prescriptions JOIN dates USING (date_id) GROUP BY ALL
)"""
DRUG_TOTALS = f"""(
    SELECT bnf_chemical_substance, {SUM_AGGREGATES} FROM prescriptions JOIN drugs USING (drug_id) GROUP BY ALL
)"""
DENORMALIZED_FACTS = """(
    SELECT * FROM prescriptions
    JOIN dates USING (date_id) JOIN regions USING (region_id) JOIN drugs USING (drug_id)
)"""

VALID_MONTH = "regexp_full_match(year_month, '[0-9]{4}(0[1-9]|1[0-2])')"
_TRIM_PATTERN = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"
_TOKEN_PATTERN = r"'\p{L}+|\P{L}+'"

VALIDATED_LINES = f"""(
    SELECT *,
        CASE
            WHEN year_month IS NULL OR region IS NULL OR substance IS NULL
                OR items IS NULL OR nic IS NULL THEN 'incomplete'
            WHEN NOT {VALID_MONTH} THEN 'bad_month'
            WHEN substance NOT IN (FROM substance_list) THEN 'unlisted'
            ELSE 'retained'
        END AS verdict,
        coalesce(array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(region, {_TOKEN_PATTERN})], ''
        ), '') AS titled_region
    FROM (
        SELECT year_month, items, nic, practice_code, landed_at,
            regexp_replace(region_name, {_TRIM_PATTERN}, '', 'g') AS region,
            regexp_replace(bnf_chemical_substance, {_TRIM_PATTERN}, '', 'g') AS substance
        FROM prescribing_rows
    )
)"""

STAGED = f"""(
    SELECT CAST(l.year_month[:4] AS INTEGER) AS year,
        l.year_month[:4] || '-' || l.year_month[5:] AS year_month,
        titled_region AS region_name,
        substance AS bnf_chemical_substance,
        CAST(sum(l.items) AS BIGINT) AS items,
        {rounded("sum(l.nic) * 10000", "10000", 2, half_even=True)} AS nic,
        count(*) AS source_rows,
        max(landed_at) AS last_landed_at
    FROM {VALIDATED_LINES} l WHERE verdict = 'retained' GROUP BY l.year_month, titled_region, substance
)"""

STUDY = f"""(
    SELECT TRY_CAST(l.year_month[:4] AS INTEGER) AS year,
        l.year_month[:4] || '-' || l.year_month[5:] AS year_month,
        region_name, bnf_chemical_substance, coalesce(l.items, 0) AS items, coalesce(nic, 0) AS cost
    FROM prescribing_rows l
    WHERE {VALID_MONTH} AND region_name IS NOT NULL
        AND bnf_chemical_substance IN (FROM substance_list)
)"""
