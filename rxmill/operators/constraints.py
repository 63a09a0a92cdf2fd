"""Count violations of relational constraints, which Parquet tables cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.operators.loading import FACT_KEY, has_dimension_ids, with_dimension_ids
from rxmill.operators.totals import or_zero, sum_where
from rxmill.schemas import (
    DIMENSION_TABLES,
    ID_COLUMNS,
    NATURAL_KEYS,
    SUBSTANCE,
    TABLE_SCHEMAS,
    union_by_name,
)
from rxmill.sources.scratch import materialize

RULES = (
    "not_null",
    "unique_key",
    "date_exists",
    "region_exists",
    "drug_exists",
    "region_width",
    "drug_width",
    "items_range",
    "nic_range",
)

# Column limits of the reporting database.
MAX_REGION_LENGTH = 100
MAX_DRUG_LENGTH = 200
ITEMS_RANGE = (-(2**31), 2**31 - 1)
NIC_LIMIT = 10**10
NULLABLE = ("actual_items", "actual_nic", "actual_cpi")

_EXISTS_RULES = {
    "dates": "date_exists",
    "regions": "region_exists",
    "drugs": "drug_exists",
}


def check_constraints(tables: Mapping[str, DataFrame], staged: DataFrame) -> DataFrame:
    """Count the rows that violate each rule in the five stored tables and in a staged batch."""
    duplicate_keys, batch_counts = _find_duplicate_keys(
        tables, _find_batch_violations(staged, tables)
    )
    stored_counts = [
        _count_stored_violations(name, tables, duplicate_keys) for name in NATURAL_KEYS
    ]
    violations = union_by_name(
        [batch_counts.withColumn("in_batch", F.lit(True)), *stored_counts]
    )
    in_batch = F.col("in_batch").isNotNull()

    def count_violations(rule: str) -> Column:
        is_violated = F.find_in_set(F.lit(rule), "broken") > 0
        return F.struct(
            F.lit(rule).alias("rule"),
            or_zero(sum_where(is_violated & ~in_batch, "count")).alias(
                "stored_violations"
            ),
            or_zero(sum_where(is_violated & in_batch, "count")).alias(
                "batch_violations"
            ),
        )

    counts = F.array(*map(count_violations, RULES))
    return violations.agg(counts.alias("counts")).select(F.inline("counts"))


def _get_unique_keys(name: str) -> dict[str, list[str]]:
    return {"id_repeats": [ID_COLUMNS[name]], "key_repeats": NATURAL_KEYS[name]}


def _find_duplicate_keys(
    tables: Mapping[str, DataFrame], batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return duplicate ids and natural keys, and batch row counts grouped by violated rules.

    Both come from one query, so the facts are shuffled by key only once. Materializing the keys
    gives Spark size statistics, so later joins avoid a shuffle as long as duplicates are few.
    """

    def find_duplicates(name: str, key: list[str]) -> DataFrame:
        if key == FACT_KEY:
            return _check_batch_against_facts(tables[name], batch)
        return tables[name].groupBy(key).count().filter(F.col("count") > 1)

    results = union_by_name(
        find_duplicates(name, key).withColumn("kind", F.lit(f"{name} {flag}"))
        for name in NATURAL_KEYS
        for flag, key in _get_unique_keys(name).items()
    )
    results = materialize(results, "repeated-keys")
    return results.drop("broken", "count"), results.select("broken", "count").dropna()


def _check_batch_against_facts(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Count staged rows by violated rules, adding ``unique_key`` if the key is already stored.

    Key columns are null unless the key is duplicated among the stored facts. ``broken`` is null
    for facts with no matching staged row.
    """
    # A string aggregate forces sort-based aggregation. The join needs that sort order anyway,
    # and tasks avoid also holding a hash table of their keys.
    key_conflict = F.max(F.lit("unique_key")).alias("clash")
    key_counts = facts.groupBy(FACT_KEY).agg(F.count("*").alias("facts"), key_conflict)
    duplicate_key = [
        F.when(F.col("facts") > 1, F.col(name)).alias(name) for name in FACT_KEY
    ]
    violated_rules = F.when(F.isnotnull("broken"), F.concat_ws(",", "broken", "clash"))
    return (
        key_counts.join(batch, FACT_KEY, "full")
        .groupBy(*duplicate_key, violated_rules.alias("broken"))
        .count()
    )


def _count_stored_violations(
    name: str, tables: Mapping[str, DataFrame], duplicate_keys: DataFrame
) -> DataFrame:
    """Return lists of violated rules (``broken``), each with a partial ``count`` of stored rows."""
    df = tables[name]
    for flag, key in _get_unique_keys(name).items():
        duplicates = duplicate_keys.filter(F.col("kind") == f"{name} {flag}").select(
            key
        )
        if key == FACT_KEY:
            # A key appears more than once if its matching staged rows violate different rules.
            duplicates = duplicates.distinct()
        df = df.join(duplicates.withColumn(flag, F.lit(True)), key, "left")
    rules = _build_row_rules(TABLE_SCHEMAS[name].names)
    rules["unique_key"] = F.col("id_repeats") | F.col("key_repeats")
    df = df.withColumn("broken", _violated_rule_names(rules))
    if name != "prescriptions":
        return df.select("broken", F.lit(1).alias("count"))

    def check_foreign_key(dimension: str, facts: DataFrame) -> DataFrame:
        id_column = ID_COLUMNS[dimension]
        rule = _EXISTS_RULES[dimension]
        dimension_ids = (
            tables[dimension].select(id_column).distinct().withColumn(rule, F.lit(True))
        )
        joined = facts.join(dimension_ids, id_column, "left")
        return joined.withColumn(
            "broken", _violated_rule_names({rule: F.isnull(rule)}, "broken")
        )

    # The regions table grows with the data, so pre-aggregate the facts before joining it.
    counts = (
        check_foreign_key("drugs", check_foreign_key("dates", df))
        .groupBy("region_id", "broken")
        .count()
    )
    return check_foreign_key("regions", counts).select("broken", "count")


def _find_batch_violations(
    staged: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each staged row's fact key and violated rules (``broken``), except ``unique_key``.

    Names and measures are validated first, so those columns need not be carried through the joins.
    """
    validated = staged.withColumn(
        "broken", _violated_rule_names(_build_row_rules(staged.columns))
    )
    rules = {
        rule: F.col(ID_COLUMNS[name]).isNull() for name, rule in _EXISTS_RULES.items()
    }
    # Hash the names of new regions to avoid skew. Their date_id is null, so they match no fact.
    return with_dimension_ids(
        validated, *(tables[name] for name in DIMENSION_TABLES)
    ).select(
        F.when(has_dimension_ids(), F.col("date_id")).alias("date_id"),
        F.coalesce("region_id", F.hash("region_name")).alias("region_id"),
        "drug_id",
        _violated_rule_names(rules, "broken").alias("broken"),
    )


def _violated_rule_names(
    rules: Mapping[str, Column], *prior_violation_cols: str
) -> Column:
    """Return the comma-separated names of a row's violated rules, or an empty string if valid."""
    return F.concat_ws(
        ",",
        *prior_violation_cols,
        *(F.when(is_violated, rule) for rule, is_violated in rules.items()),
    )


def _build_row_rules(columns: list[str]) -> dict[str, Column]:
    """Build the violation condition for each row-level rule that applies to the given columns."""
    limits = {
        "region_name": ("region_width", F.length("region_name") > MAX_REGION_LENGTH),
        SUBSTANCE: ("drug_width", F.length(SUBSTANCE) > MAX_DRUG_LENGTH),
        "items": ("items_range", ~F.col("items").between(*ITEMS_RANGE)),
        "nic": ("nic_range", F.abs("nic") >= NIC_LIMIT),
    }
    rules = dict(limits[name] for name in columns if name in limits)
    rules["not_null"] = F.greatest(
        *(F.isnull(name) for name in columns if name not in NULLABLE)
    )
    return rules
