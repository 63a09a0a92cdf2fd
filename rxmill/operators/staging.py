"""Clean practice-level lines and aggregate them by month, region and substance.

Lines that fail a validation rule are dropped. When a data quality report is needed, cleaning and
auditing share one scan and one shuffle: ``ledger`` sums the valid lines and only counts the rejected
ones, and both the staged rows and the report are derived from its output.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions import months, text
from rxmill.operators.totals import or_zero, sum_where
from rxmill.schemas import GRAIN, LINE_COLUMNS, MONEY, STAGED_SCHEMA, SUBSTANCE, TEXT

Substances = DataFrame | Sequence[str]

INCOMPLETE = "incomplete"
BAD_NUMBER = "bad_number"
BAD_MONTH = "bad_month"
UNLISTED = "unlisted"
DROP_REASONS = (INCOMPLETE, BAD_NUMBER, BAD_MONTH)

_MEASURE_VALUE_COLUMNS = {"items": "items_value", "nic": "nic_value"}


def is_listed(substances: Substances) -> Column:
    """Check whether a line's substance is in ``substances``, a DataFrame or a sequence of names."""
    allowlist = (
        substances.select(SUBSTANCE)
        if isinstance(substances, DataFrame)
        else [*substances]
    )
    return F.col(SUBSTANCE).isin(allowlist)


def number(lines: DataFrame, name: str) -> Column:
    """Return a measure as a numeric column, parsing it if it is stored as a string."""
    return (
        text.plain_number(F.col(name))
        if lines.schema[name].dataType == TEXT
        else F.col(name)
    )


def aggregate_exact_sums(
    lines: DataFrame,
    substances: Substances,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum the valid lines without rounding, and count them as ``source_rows``.

    ``by`` adds grouping columns and ``also`` adds aggregate expressions.
    """
    valid_lines = _normalize_lines(lines).filter(
        reduce(and_, _build_validation_rules(substances).values())
    )
    return _aggregate_lines(valid_lines, by, also)


def ledger(lines: DataFrame, substances: Substances) -> DataFrame:
    """Return the ``aggregate_exact_sums`` rows plus one row with null sums per drop reason.

    ``fault`` is the first rule a line fails. A ``skip_reason`` in the input takes precedence.
    """
    # Negating a rule would produce a NOT IN, which Spark executes as a nested loop join.
    drop_reasons = [
        F.when(rule, None).otherwise(reason)
        for reason, rule in _build_validation_rules(substances).items()
    ]
    skip_reason_cols = ["skip_reason"] if "skip_reason" in lines.columns else []
    validated = _normalize_lines(lines).withColumn(
        "fault", F.coalesce(*skip_reason_cols, *drop_reasons)
    )
    is_valid = F.isnull("fault")
    masked_cols = {
        name: F.when(is_valid, F.col(name))
        for name in (*GRAIN, *_MEASURE_VALUE_COLUMNS.values())
    }
    return _aggregate_lines(validated.withColumns(masked_cols), ["fault"])


def round_staged_sums(sums: DataFrame) -> DataFrame:
    """Convert exact sums to staged rows: integer items, and cost rounded half-even to the penny."""
    return sums.select(
        months.extract_year(F.col("year_month")).alias("year"),
        *GRAIN,
        F.col("items").cast("long"),
        F.bround("nic", 2).cast(MONEY).alias("nic"),
        *(name for name in sums.columns if name not in STAGED_SCHEMA.names),
    )


def ledger_to_staged_rows(ledger_df: DataFrame) -> DataFrame:
    """Build the staged table from the output of ``ledger``."""
    return round_staged_sums(ledger_df.filter(F.isnotnull("items"))).select(
        STAGED_SCHEMA.names
    )


def stage(lines: DataFrame, substances: Substances) -> DataFrame:
    """Clean and aggregate lines to one row per month, region and listed substance."""
    return round_staged_sums(aggregate_exact_sums(lines, substances)).select(
        STAGED_SCHEMA.names
    )


def count_lines_by_drop_reason(*reasons: str) -> Column:
    """Build a ``ledger`` aggregate counting lines dropped for ``reasons``, or valid lines if none."""
    condition = F.col("fault").isin(*reasons) if reasons else F.isnull("fault")
    return or_zero(sum_where(condition, "source_rows"))


def build_funnel(lines: DataFrame, substances: Substances) -> DataFrame:
    """Return one row of counts reconciling all input lines. Unparseable numbers count as missing."""
    return ledger(lines, substances).agg(
        or_zero(F.sum("source_rows")).alias("rows_loaded"),
        count_lines_by_drop_reason(INCOMPLETE, BAD_NUMBER).alias("rows_incomplete"),
        count_lines_by_drop_reason(BAD_MONTH).alias("rows_bad_month"),
        count_lines_by_drop_reason(UNLISTED).alias("rows_unlisted"),
        count_lines_by_drop_reason().alias("rows_retained"),
        F.count_distinct(SUBSTANCE).alias("drugs_found"),
        F.count(SUBSTANCE).alias("rows_staged"),
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    measures = {
        value_col: number(lines, name)
        for name, value_col in _MEASURE_VALUE_COLUMNS.items()
    }
    return lines.withColumns({SUBSTANCE: text.strip(F.col(SUBSTANCE)), **measures})


def _build_validation_rules(substances: Substances) -> dict[str, Column]:
    """Map each drop reason to the condition a normalized line must satisfy, in priority order."""
    return {
        INCOMPLETE: reduce(and_, map(F.isnotnull, LINE_COLUMNS)),
        BAD_NUMBER: reduce(and_, map(F.isnotnull, _MEASURE_VALUE_COLUMNS.values())),
        BAD_MONTH: months.is_period(F.col("year_month")),
        UNLISTED: is_listed(substances),
    }


def _aggregate_lines(
    lines: DataFrame, by: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the measures, then format months and title-case regions once there are fewer rows."""
    month = F.col("year_month")
    region = F.col("region_name")
    sums = [
        F.sum(value_col).alias(name)
        for name, value_col in _MEASURE_VALUE_COLUMNS.items()
    ]
    return (
        lines.withColumn("region_name", text.strip(region))
        .groupBy(*by, month, text.title_key(region).alias("region_name"), SUBSTANCE)
        .agg(*sums, F.count("*").alias("source_rows"), *also)
        .withColumn("year_month", months.period_to_label(month))
        .withColumn("region_name", text.title_from_key(region))
    )
