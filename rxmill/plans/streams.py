"""Streaming queries that process all available rows of a table and return the stored result.

Pass the same ``target`` again to resume from the previous run's checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.operators import totals
from rxmill.schemas import FILE_KEY, LINE_COLUMNS
from rxmill.sources.database import Database
from rxmill.sources.scratch import materialize_lookup, new_scratch_path
from rxmill.sources.tables import (
    repartition_text_table,
    read_table,
    read_tables,
    stream_table,
    get_table,
)
from rxmill.streaming.file_loads import ingest_file_stream
from rxmill.streaming.monthly_update import refresh_national_forecast
from rxmill.streaming.running_totals import update_download_status, update_staged_totals


def stream_landed_files_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load each landed file once and return the fact rows with their source file lineage."""
    warehouse = ingest_file_stream(
        repartition_text_table(
            stream_table(spark, folder, "landed_files"), folder, "landed_files"
        ),
        read_table(spark, folder, "substance_list"),
        target or new_scratch_path(spark, "streamed-warehouse"),
    ).warehouse
    facts_df = totals.named(warehouse.read("prescriptions"), *warehouse.dimensions())
    return facts_df.select(*LINE_COLUMNS, *FILE_KEY)


def stream_monthly_update(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the national forecast, refreshed after each incremental load of landed files.

    The files are ingested in two runs, split by landing time with the earlier files first.
    """
    target = target or new_scratch_path(spark, "monthly-update")
    files_df, substances_df = read_tables(
        spark, folder, "landed_files", "substance_list"
    )
    inbox_table = get_table(spark, f"{target}/inbox", "landed_files")
    inbox_table.create()
    landed_at_seconds = F.unix_seconds(F.col("landed_at").cast("timestamp"))
    for batch_df in (
        files_df.filter(
            landed_at_seconds < files_df.agg(F.avg(landed_at_seconds)).scalar()
        ),
        files_df,
    ):
        existing_keys_df = materialize_lookup(
            inbox_table.read().select(*FILE_KEY), "delivered-files"
        )
        inbox_table.append(batch_df.join(existing_keys_df, [*FILE_KEY], "anti"))
        file_stream = stream_table(spark, f"{target}/inbox", "landed_files")
        file_stream = repartition_text_table(file_stream, folder, "landed_files")
        ingest_result = ingest_file_stream(
            file_stream, substances_df, f"{target}/warehouse"
        )
        forecast_df = refresh_national_forecast(
            ingest_result.warehouse, Database.configured(spark)
        )
    return forecast_df


def stream_staged_totals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally update and return the staged totals, including late-arriving raw rows."""
    return update_staged_totals(
        stream_table(spark, folder, "prescribing_rows"),
        read_table(spark, folder, "substance_list"),
        target or new_scratch_path(spark, "staged-totals"),
    )


def stream_download_status(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally update and return the download status by site and month from the log."""
    log_stream = stream_table(spark, folder, "download_log")
    return update_download_status(
        log_stream, target or new_scratch_path(spark, "download-status")
    )
