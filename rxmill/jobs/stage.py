"""Stage job: clean lines, aggregate by month, region and substance, and count excluded rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rxmill.operators import combining, staging
from rxmill.operators.combining import SKIP_REASONS
from rxmill.operators.staging import DROP_REASONS, UNLISTED
from rxmill.sources.outputs import Output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingReport:
    """Row counts by outcome. Dropped rows were invalid; removed rows had an unlisted substance."""

    rows_loaded: int
    rows_dropped: dict[str, int]
    rows_removed: int
    rows_retained: int
    rows_staged: int
    files_skipped: dict[str, int]


def stage(
    lines: DataFrame, substances: staging.Substances, output: Output
) -> StagingReport:
    """Write staged rows from typed or string input, collecting metrics in the same pass."""
    observation = Observation()
    exclusion_reasons = (*SKIP_REASONS, *DROP_REASONS, UNLISTED)
    ledger_df = staging.ledger(lines, substances).observe(
        observation,
        F.count("items").alias("staged"),
        staging.count_lines_by_drop_reason().alias("retained"),
        *(
            staging.count_lines_by_drop_reason(reason).alias(reason)
            for reason in exclusion_reasons
        ),
    )
    output.write(staging.ledger_to_staged_rows(ledger_df))

    counts = observation.get
    report = StagingReport(
        rows_loaded=sum(
            counts[outcome] for outcome in (*DROP_REASONS, UNLISTED, "retained")
        ),
        rows_dropped={reason: counts[reason] for reason in DROP_REASONS},
        rows_removed=counts[UNLISTED],
        rows_retained=counts["retained"],
        rows_staged=counts["staged"],
        files_skipped={
            reason: counts[reason] for reason in SKIP_REASONS if counts[reason]
        },
    )
    log.info("Staged into %s: %s", output.path, report)
    return report


def stage_files(
    files: DataFrame, substances: staging.Substances, output: Output
) -> StagingReport:
    """Stage raw files directly, without writing the intermediate combined extract."""
    return stage(
        combining.parse_lines_with_skipped_files(combining.inspect_files(files)),
        substances,
        output,
    )
