"""Determine which rows to load into the warehouse. The first write wins, so loads are idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions import months
from rxmill.operators import totals
from rxmill.schemas import FORECASTS_SCHEMA, GRAIN, MONEY, NATURAL_KEYS, SUBSTANCE

FACT_KEY = NATURAL_KEYS["prescriptions"]
FORECAST_KEY = NATURAL_KEYS["forecasts"]

ACTION_INSERTED = "inserted"
ACTION_REPLACED = "replaced"
ACTION_KEPT = "kept"
UPSERT_ACTIONS = (ACTION_INSERTED, ACTION_REPLACED, ACTION_KEPT)


def members(staged: DataFrame, dimension: str) -> DataFrame:
    """Extract a dimension's distinct members from staged rows, with attributes but no ids yet."""
    distinct_keys = staged.select(NATURAL_KEYS[dimension]).dropna().distinct()
    if dimension != "dates":
        return distinct_keys
    month_start = months.first_day(F.col("year_month"))
    return distinct_keys.filter(months.is_month_label(F.col("year_month"))).withColumns(
        {
            "year": F.year(month_start),
            "month": F.month(month_start),
            "month_name": F.date_format(month_start, "MMMM"),
        }
    )


def deduplicate_by_key(incoming: DataFrame, table: str) -> DataFrame:
    """Deduplicate on the table's natural key, counting each key's rows in ``times_offered``."""
    key_columns = NATURAL_KEYS[table]
    first_values = (
        F.first(name).alias(name)
        for name in incoming.columns
        if name not in key_columns
    )
    return incoming.groupBy(key_columns).agg(
        F.count("*").alias("times_offered"), *first_values
    )


def find_new_rows(
    deduplicated: DataFrame, existing: DataFrame, table: str
) -> DataFrame:
    """Return the rows whose natural key is not in the existing table."""
    return deduplicated.join(existing, NATURAL_KEYS[table], "anti")


def with_dimension_ids(
    staged: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Add the three dimension ids to staged rows, with null where a lookup finds no match."""
    return (
        staged.join(dates.select("date_id", "year_month"), "year_month", "left")
        .join(drugs, SUBSTANCE, "left")
        .join(regions, "region_name", "left")
        .select(*staged.columns, *FACT_KEY)
    )


def has_dimension_ids() -> Column:
    """Check whether ``with_dimension_ids`` resolved all three ids."""
    return F.least(*(F.col(name).isNotNull() for name in FACT_KEY))


def find_unresolved_rows(
    staged: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return the staged rows that a fact load would skip, given the current dimension tables."""
    staged_with_ids = with_dimension_ids(staged, dates, regions, drugs)
    return staged_with_ids.filter(~has_dimension_ids()).select(
        *GRAIN, "items", "nic", *FACT_KEY
    )


def ignored_revisions(
    staged: DataFrame,
    facts: DataFrame,
    dates: DataFrame,
    regions: DataFrame,
    drugs: DataFrame,
) -> DataFrame:
    """Return staged rows whose measures differ from an existing fact. A load ignores these."""
    existing = facts.withColumnsRenamed({"items": "stored_items", "nic": "stored_nic"})
    items_change = F.col("items") - F.col("stored_items")
    nic_change = F.col("nic") - F.col("stored_nic")
    return (
        with_dimension_ids(staged, dates, regions, drugs)
        .join(existing, FACT_KEY)
        .filter((items_change != 0) | (nic_change != 0))
        .select(
            *GRAIN,
            "stored_items",
            F.col("items").alias("staged_items"),
            items_change.alias("items_change"),
            "stored_nic",
            F.col("nic").alias("staged_nic"),
            nic_change.cast(MONEY).alias("nic_change"),
        )
    )


def upsert_forecasts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a new forecast run into the existing table, recording each row's ``action``.

    A replaced row keeps its id and takes all of the incoming values, including nulls. An inserted
    row has no id yet.
    """
    payload = F.struct(
        *(n for n in FORECASTS_SCHEMA.names if n not in ("forecast_id", *FORECAST_KEY))
    )
    target = existing.select("forecast_id", *FORECAST_KEY, payload.alias("old"))
    source = incoming.dropDuplicates(FORECAST_KEY).select(
        *FORECAST_KEY, payload.alias("new")
    )
    action = (
        F.when(F.isnull("new"), ACTION_KEPT)
        .when(F.isnull("old"), ACTION_INSERTED)
        .otherwise(ACTION_REPLACED)
    )
    merged = target.join(source, FORECAST_KEY, "full").withColumn(
        "figures", F.coalesce("new", "old")
    )
    return merged.select(
        "forecast_id", *FORECAST_KEY, "figures.*", action.alias("action")
    )


def compute_monthly_control_totals(
    facts: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Compute monthly counts and sums for detecting missing or duplicate facts after a load."""
    return (
        totals.named(facts, dates, regions, drugs)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("region_name", SUBSTANCE).alias("distinct_keys"),
            F.sum("items").alias("total_items"),
            F.sum("nic").cast(MONEY).alias("total_nic"),
        )
    )
