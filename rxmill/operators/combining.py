"""Parse and combine monthly CSV files with schema drift.

The input has ``site``, ``filename`` and ``content`` columns. A large file may be split across
several rows, with ``continues`` set on all but the first. Each row's content is parsed against its
own header in the task that reads it, so records are never shuffled and never leave the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions import csv_text
from rxmill.functions.evaluation import with_optimizer_barrier
from rxmill.functions.text import null_if_missing
from rxmill.schemas import FILE_KEY, FILE_PREFIX, FILE_SUFFIX, LINE_COLUMNS

HEADER_NAMES = tuple(name.upper() for name in LINE_COLUMNS)

STATUS_READ = "read"
STATUS_UNREADABLE = "unreadable"
STATUS_EMPTY = "empty"
STATUS_NO_COLUMNS = "no_columns"
SKIP_REASONS = (STATUS_UNREADABLE, STATUS_EMPTY, STATUS_NO_COLUMNS)


def inspect_files(files: DataFrame) -> DataFrame:
    """Filter to CSV files and replace ``content`` with the parse results.

    Every file gets a ``status``. Usable files also get their data ``records``, the indices of the
    five expected columns (``places``), and the names of any that are ``missing``.
    """
    content = F.col("content")
    header = F.col("header")
    records = F.col("all_records")
    expected_names = F.lit([*HEADER_NAMES])
    status = (
        F.when(csv_text.is_malformed(records), STATUS_UNREADABLE)
        .when(F.size(records) == 0, STATUS_EMPTY)
        .when(F.arrays_overlap(header, expected_names), STATUS_READ)
        .otherwise(STATUS_NO_COLUMNS)
    )
    parsed_cols = {
        "records": F.slice(records, 2, F.size(records)),
        "places": F.transform(
            expected_names, lambda name: F.array_position(header, name).cast("int") - 1
        ),
        "missing": F.array_except(expected_names, header),
    }
    defaults = {
        "size_bytes": F.octet_length(content).cast("long"),
        "continues": F.lit(False),
    }
    csv_files = files.filter(F.col("filename").endswith(FILE_SUFFIX)).withColumns(
        {name: value for name, value in defaults.items() if name not in files.columns}
    )
    cols_if_usable = (
        F.when(is_usable(), expr).alias(name) for name, expr in parsed_cols.items()
    )
    return (
        csv_files.withColumn("first_record", csv_text.first_record(content))
        .withColumn(
            "header",
            F.transform(csv_text.fields(F.col("first_record")), csv_text.unquote),
        )
        .withColumn("all_records", csv_text.records(content, F.size(header)))
        .withColumn("status", status)
        .select(
            *csv_files.drop("content").columns,
            with_optimizer_barrier(F.col("status"), *cols_if_usable),
        )
    )


def is_usable() -> Column:
    """Return whether an inspected file can be combined."""
    return F.col("status") == STATUS_READ


def audit_files(files: DataFrame) -> DataFrame:
    """Report the period, size, status, row count and missing columns of each CSV file."""
    period = F.replace(F.replace("filename", F.lit(FILE_PREFIX)), F.lit(FILE_SUFFIX))
    audit = inspect_files(files).select(
        *FILE_KEY,
        period.alias("period"),
        "size_bytes",
        "status",
        F.array_size("records").cast("long").alias("row_count"),
        F.array_join("missing", ",").alias("missing_columns"),
    )
    if "continues" not in files.columns:
        return audit
    per_file = audit.groupBy(audit.drop("row_count").columns)
    return per_file.agg(F.sum("row_count").alias("row_count")).select(audit.columns)


def combine_files(files: DataFrame) -> DataFrame:
    """Return one row per data record in the usable files: its file key and five string fields."""
    return parse_usable_lines(inspect_files(files))


def parse_usable_lines(
    inspected_files: DataFrame, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Parse the five fields of each record, passing through the file columns listed in ``keep``."""
    return _parse_records(
        inspected_files.withColumn("record", F.explode("records")), keep
    )


def parse_lines_with_skipped_files(inspected_files: DataFrame) -> DataFrame:
    """Like ``parse_usable_lines``, plus one row per skipped file with only ``skip_reason`` set."""
    filtered_files = inspected_files.filter(
        (F.size("records") > 0) | ~(is_usable() | F.col("continues"))
    )
    return _parse_records(
        filtered_files.select(
            F.when(~is_usable(), F.col("status")).alias("skip_reason"),
            "places",
            F.explode_outer("records").alias("record"),
        ),
        ["skip_reason"],
    )


def _parse_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    raw_fields = {
        name: F.get("fields", F.col("places")[i]) for i, name in enumerate(LINE_COLUMNS)
    }
    cleaned_fields = (null_if_missing(F.col(name)).alias(name) for name in LINE_COLUMNS)
    return (
        records.withColumn("fields", csv_text.fields(F.col("record")))
        .withColumns(raw_fields)
        .withColumns({name: csv_text.unquote(F.col(name)) for name in LINE_COLUMNS})
        .select(*keep, with_optimizer_barrier(*cleaned_fields))
    )
