"""Ingestion queries, from resource discovery on the source sites through to staging."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.jobs import collect, combine, stage
from rxmill.operators import combining, discovery, downloads, staging
from rxmill.operators.discovery import FIRST_MONTH
from rxmill.plans.inputs import resume_landing_zone, read_extract
from rxmill.schemas import COMBINED_SCHEMA, STAGED_SCHEMA
from rxmill.sources.outputs import Output
from rxmill.sources.scratch import materialize, new_scratch_path
from rxmill.sources.tables import read_table, read_tables, read_text_table


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text and absolute URL of every link on the fetched pages."""
    return discovery.extract_links(read_text_table(spark, folder, "portal_responses"))


def discover_resources(spark: SparkSession, folder: str) -> DataFrame:
    """List the monthly resources on each site's index page, parsing the month from the title."""
    return discovery.discover_resources(read_table(spark, folder, "portal_responses"))


def offered_months(
    spark: SparkSession, folder: str, start_month: str = FIRST_MONTH
) -> DataFrame:
    """Return one resource per site and month, from ``start_month`` onwards."""
    return discovery.get_offered_months(
        read_table(spark, folder, "portal_responses"), start_month
    )


def resolve_download_urls(
    spark: SparkSession, folder: str, start_month: str = FIRST_MONTH
) -> DataFrame:
    """Resolve the CSV download URL for each site and month, from ``start_month`` onwards."""
    responses_df = read_text_table(spark, folder, "portal_responses")
    return discovery.resolve_download_urls(responses_df, start_month)


def completed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months logged as successfully downloaded for each site."""
    return downloads.completed_months(read_table(spark, folder, "download_log"))


def pending_downloads(
    spark: SparkSession, folder: str, start_month: str = FIRST_MONTH
) -> DataFrame:
    """List the months a collection run would download and why, without fetching anything."""
    log_df, files_df = read_tables(spark, folder, "download_log", "landed_files")
    return downloads.pending_downloads(
        offered_months(spark, folder, start_month), log_df, files_df
    )


def collect_monthly_files(
    spark: SparkSession,
    folder: str,
    start_month: str = FIRST_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Download the missing months to the landing zone and log every attempt."""
    zone = resume_landing_zone(
        spark, folder, target or new_scratch_path(spark, "landing")
    )
    return collect.collect(
        read_text_table(spark, folder, "portal_responses"), zone, start_month
    )


def ingest_summary(
    spark: SparkSession, folder: str, start_month: str = FIRST_MONTH
) -> DataFrame:
    """Count months found, saved and failed, files read and failed, and rows combined per site."""
    responses_df = read_text_table(spark, folder, "portal_responses")
    log_df, files_df = read_tables(spark, folder, "download_log", "landed_files")
    urls_df = discovery.resolve_download_urls(responses_df, start_month)
    worklist_df = materialize(
        downloads.with_download_state(urls_df, log_df, files_df), "download-worklist"
    )
    return downloads.ingest_summary(
        worklist_df, responses_df, read_text_table(spark, folder, "landed_files")
    )


def landed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landed CSV file's period, size, record count, missing columns and read status."""
    return combining.audit_files(read_text_table(spark, folder, "landed_files"))


def landing_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the download log with the landed files.

    The result identifies verified, missing, truncated and unlogged files.
    """
    return downloads.reconcile_download_log(
        *read_tables(spark, folder, "download_log", "landed_files")
    )


def combine_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all usable landed files into a five-column CSV extract and read it back."""
    output = Output(new_scratch_path(spark, "combined"), "csv")
    report = combine.combine(read_text_table(spark, folder, "landed_files"), output)
    if not report.files_read:
        return spark.createDataFrame([], COMBINED_SCHEMA)
    return output.read(spark, COMBINED_SCHEMA)


def stage_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staged rows directly from the raw text of the landed files."""
    output = Output(new_scratch_path(spark, "staged"))
    files_df = read_text_table(spark, folder, "landed_files")
    stage.stage_files(files_df, read_table(spark, folder, "substance_list"), output)
    return output.read(spark, STAGED_SCHEMA)


def stage_prescribing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the combined extract and aggregate it by month, region and listed substance."""
    output = Output(new_scratch_path(spark, "staged"))
    stage.stage(*read_extract(spark, folder), output)
    return output.read(spark, STAGED_SCHEMA)


def staging_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count extract rows by validation outcome: incomplete, invalid month, unlisted or retained."""
    return staging.build_funnel(*read_extract(spark, folder))
