"""DuckDB reference SQL for warehousing queries that return no newly generated surrogate keys."""

from rxmill.plans.shared_sql import DENORMALIZED_FACTS, STAGED
from rxmill.schemas import ID_COLUMNS, NATURAL_KEYS, TABLE_SCHEMAS

_GRAIN = "year_month, region_name, bnf_chemical_substance"
_STAGED_WITH_IDS = f"""(
    SELECT {_GRAIN}, items, nic, date_id, region_id, drug_id FROM {STAGED}
    LEFT JOIN dates USING (year_month) LEFT JOIN regions USING (region_name)
    LEFT JOIN drugs USING (bnf_chemical_substance)
)"""

UNRESOLVED_FACT_ROWS = f"""
SELECT * FROM {_STAGED_WITH_IDS} WHERE date_id IS NULL OR region_id IS NULL OR drug_id IS NULL
"""

IGNORED_REVISIONS = f"""
SELECT {_GRAIN}, f.items AS stored_items, s.items AS staged_items,
    s.items - f.items AS items_change,
    f.nic AS stored_nic, s.nic AS staged_nic, CAST(s.nic - f.nic AS DECIMAL(18, 2)) AS nic_change
FROM {DENORMALIZED_FACTS} f JOIN {STAGED} s USING ({_GRAIN})
WHERE s.items <> f.items OR s.nic <> f.nic
"""

RESUME_STOPPED_LOAD = f"""
SELECT year_month, count(*) AS fact_rows,
    count(DISTINCT (region_name, bnf_chemical_substance)) AS distinct_keys,
    CAST(sum(items) AS BIGINT) AS total_items, CAST(sum(nic) AS DECIMAL(18, 2)) AS total_nic
FROM (
    SELECT {_GRAIN}, items, nic FROM {DENORMALIZED_FACTS}
    UNION ALL
    SELECT {_GRAIN}, items, nic FROM {STAGED} s ANTI JOIN {DENORMALIZED_FACTS} f USING ({_GRAIN})
) GROUP BY ALL
"""

PUBLISH_TO_DATABASE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS inserted_first,
        CAST(0 AS BIGINT) AS inserted_second, count(*) AS stored_rows,
        CAST({"sum(items)" if table == "prescriptions" else "NULL"} AS BIGINT) AS total_items,
        CAST({"sum(nic)" if table == "prescriptions" else "NULL"} AS DECIMAL(18, 2)) AS total_nic
    FROM {table}""" for table in NATURAL_KEYS)

_ROWS_WITH_NULLS = " + ".join(
    f"(SELECT count(*) FROM {table} WHERE "
    + " OR ".join(
        f"{column} IS NULL"
        for column in TABLE_SCHEMAS[table].names
        if "actual" not in column
    )
    + ")"
    for table in NATURAL_KEYS
)
_ROWS_WITH_DUPLICATE_KEYS = " + ".join(f"""(SELECT count(*) FROM (
        FROM {table} QUALIFY count(*) OVER (PARTITION BY {ID_COLUMNS[table]}) > 1
            OR count(*) OVER (PARTITION BY {", ".join(key_columns)}) > 1
    ))""" for table, key_columns in NATURAL_KEYS.items())

CHECK_WAREHOUSE_CONSTRAINTS = f"""
WITH batch AS {_STAGED_WITH_IDS}
SELECT 'not_null' AS rule, {_ROWS_WITH_NULLS} AS stored_violations,
    (SELECT count(*) FROM batch WHERE year_month IS NULL OR region_name IS NULL
        OR bnf_chemical_substance IS NULL OR items IS NULL OR nic IS NULL) AS batch_violations
UNION ALL SELECT 'unique_key', {_ROWS_WITH_DUPLICATE_KEYS},
    (SELECT count(*) FROM batch SEMI JOIN {DENORMALIZED_FACTS} f USING ({_GRAIN}))
UNION ALL SELECT 'date_exists',
    (SELECT count(*) FROM prescriptions ANTI JOIN dates USING (date_id)),
    (SELECT count(*) FROM batch WHERE date_id IS NULL)
UNION ALL SELECT 'region_exists',
    (SELECT count(*) FROM prescriptions ANTI JOIN regions USING (region_id)),
    (SELECT count(*) FROM batch WHERE region_id IS NULL)
UNION ALL SELECT 'drug_exists',
    (SELECT count(*) FROM prescriptions ANTI JOIN drugs USING (drug_id)),
    (SELECT count(*) FROM batch WHERE drug_id IS NULL)
UNION ALL SELECT 'region_width',
    (SELECT count(*) FROM regions WHERE length(region_name) > 100),
    (SELECT count(*) FROM batch WHERE length(region_name) > 100)
UNION ALL SELECT 'drug_width',
    (SELECT count(*) FROM drugs WHERE length(bnf_chemical_substance) > 200),
    (SELECT count(*) FROM batch WHERE length(bnf_chemical_substance) > 200)
UNION ALL SELECT 'items_range',
    (SELECT count(*) FROM prescriptions WHERE items < -2147483648 OR items > 2147483647),
    (SELECT count(*) FROM batch WHERE items < -2147483648 OR items > 2147483647)
UNION ALL SELECT 'nic_range',
    (SELECT count(*) FROM prescriptions WHERE abs(nic) >= 10000000000),
    (SELECT count(*) FROM batch WHERE abs(nic) >= 10000000000)
"""
