"""Incrementally load each landed file into the star schema exactly once."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.jobs.load import load_staged
from rxmill.operators import combining, staging
from rxmill.schemas import FILE_KEY, GRAIN, PRESCRIPTIONS_WITH_LINEAGE_SCHEMA
from rxmill.sources import landing
from rxmill.sources.scratch import materialize
from rxmill.sources.warehouse import Warehouse
from rxmill.streaming.batches import process_available

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("landed_at", *FILE_KEY)


@dataclass(frozen=True)
class RunReport:
    """The number of new files read and facts inserted into the warehouse by one run."""

    warehouse: Warehouse = field(repr=False, compare=False)
    files_read: int
    facts_inserted: int


def ingest_file_stream(
    files: DataFrame,
    substances: staging.Substances,
    folder: str,
    database: str | None = None,
) -> RunReport:
    """Load the available files from a stream into the warehouse in ``folder``.

    Each fact records its source site and filename. Only new keys are inserted, so replaying a batch
    after a restart creates no duplicates. There is no watermark: late data is always accepted.
    """
    return _run_ingestion(
        files, lambda batch_df: batch_df, substances, folder, database
    )


def ingest_landing_dir(
    spark: SparkSession,
    raw_folder: str,
    substances: staging.Substances,
    folder: str,
    database: str | None = None,
) -> RunReport:
    """Like ``ingest_file_stream``, for new files in ``raw_folder`` or its per-site subfolders."""

    def read_files(listing_df: DataFrame) -> DataFrame:
        return landing.read_listed_files(listing_df, raw_folder)

    return _run_ingestion(
        landing.stream_file_listing(spark, raw_folder),
        read_files,
        substances,
        folder,
        database,
    )


def stage_first_arrivals(files: DataFrame, substances: staging.Substances) -> DataFrame:
    """Stage each file separately, then deduplicate by key, keeping the earliest file's row.

    The result for a batch of files is the same as loading them one at a time.
    """
    records_df = combining.parse_usable_lines(
        combining.inspect_files(files), keep=ARRIVAL_ORDER
    )
    per_file_df = staging.aggregate_exact_sums(records_df, substances, by=ARRIVAL_ORDER)
    earliest = F.min(F.struct(*ARRIVAL_ORDER, "items", "nic")).alias("earliest")
    return staging.round_staged_sums(
        per_file_df.groupBy(*GRAIN).agg(earliest).select(*GRAIN, "earliest.*")
    )


def _run_ingestion(
    stream_df: DataFrame,
    read: Callable[[DataFrame], DataFrame],
    substances: staging.Substances,
    folder: str,
    database: str | None,
) -> RunReport:
    warehouse = Warehouse(
        stream_df.sparkSession, folder, database, PRESCRIPTIONS_WITH_LINEAGE_SCHEMA
    ).create()
    insert_counts = []

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        staged_df = materialize(
            stage_first_arrivals(read(batch_df), substances), "arrived-rows"
        )
        insert_counts.append(
            load_staged(warehouse, staged_df).inserted["prescriptions"]
        )

    files_read = process_available(stream_df, process_batch, f"{folder}/_progress")
    report = RunReport(warehouse, files_read, sum(insert_counts))
    log.info("Followed the files into %s: %s", folder, report)
    return report
