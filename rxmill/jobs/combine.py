"""Combine job: merge all usable monthly files into one extract with a five-column schema."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.text import null_if_missing
from rxmill.operators import combining
from rxmill.operators.combining import HEADER_NAMES, STATUS_READ, SKIP_REASONS
from rxmill.operators.totals import or_zero
from rxmill.schemas import LINE_COLUMNS, TEXT, build_schema
from rxmill.sources.outputs import Output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CombineReport:
    """File and row counts for a combine run, including files by skip reason and missing column."""

    files_read: int
    files_failed: int
    files_missing_columns: int
    rows_combined: int
    skipped_as: dict[str, int]
    lacking: dict[str, int]
    files: DataFrame = field(repr=False, compare=False)

    @property
    def problems(self) -> DataFrame:
        """Audit rows for files that were skipped or had missing columns. Rereads the files."""
        return combining.audit_files(self.files).filter(
            ~F.col("missing_columns").eqNullSafe("")
        )


def combine(files: DataFrame, output: Output) -> CombineReport:
    """Write the records of all usable files, leaving existing output unchanged if none is usable.

    The files are parsed once, and metrics are collected in the same pass.
    """
    inspected_df = combining.inspect_files(files)
    observation = Observation()
    lines = combining.parse_usable_lines(
        inspected_df.observe(observation, *_build_file_count_aggs())
    )
    output.write_if(lines, lambda: observation.get[STATUS_READ] > 0)

    counts = observation.get
    if not counts[STATUS_READ]:
        log.warning("No file is usable, so %s stays as it is", output.path)
    report = CombineReport(
        files_read=counts[STATUS_READ],
        files_failed=sum(counts[reason] for reason in SKIP_REASONS),
        files_missing_columns=counts["incomplete"],
        rows_combined=counts["rows"],
        skipped_as={
            reason: counts[reason] for reason in SKIP_REASONS if counts[reason]
        },
        lacking={name: counts[name] for name in HEADER_NAMES if counts[name]},
        files=files,
    )
    level = logging.WARNING if report.skipped_as or report.lacking else logging.INFO
    log.log(level, "Combined for %s: %s", output.path, report)
    return report


def read_combined(spark: SparkSession, combined: Output) -> DataFrame:
    """Read the five columns of a combined extract as strings.

    A CSV extract from another tool may use any column order or case and include extra columns.
    """
    column_names = (
        combined.column_names(spark) if combined.format == "csv" else LINE_COLUMNS
    )
    lines = combined.read(spark, build_schema(**dict.fromkeys(column_names, TEXT)))
    return lines.select(
        *(null_if_missing(F.col(name)).alias(name) for name in LINE_COLUMNS)
    )


def _build_file_count_aggs() -> list[Column]:
    conditions = {
        status: F.col("status") == status for status in (STATUS_READ, *SKIP_REASONS)
    }
    conditions |= {name: F.array_contains("missing", name) for name in HEADER_NAMES}
    conditions["incomplete"] = F.array_size("missing") > 0
    file_counts = [
        F.count_if(condition & ~F.col("continues")).alias(name)
        for name, condition in conditions.items()
    ]
    return [*file_counts, or_zero(F.sum(F.array_size("records"))).alias("rows")]
