"""Shared helpers that build the inputs of named queries from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.jobs import forecast
from rxmill.operators import staging
from rxmill.sources.landing import LandingZone
from rxmill.sources.outputs import Output
from rxmill.sources.scratch import new_scratch_path
from rxmill.sources.tables import (
    read_facts_and_dimensions,
    read_table,
    read_tables,
    read_text_table,
)


def resume_landing_zone(spark: SparkSession, folder: str, target: str) -> LandingZone:
    """Open a landing zone at ``target`` that resumes from the folder's files and download log."""
    zone = LandingZone(
        spark, target, archive=read_text_table(spark, folder, "landed_files")
    )
    if not zone.log.loads():
        zone.log.append(read_table(spark, folder, "download_log"))
    return zone


def read_extract(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the combined extract and the list of substances under study."""
    return read_tables(spark, folder, "prescribing_rows", "substance_list")


def load_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows without materializing them, for queries that read them once."""
    return staging.stage(*read_extract(spark, folder))


def write_staged(spark: SparkSession, folder: str) -> Output:
    """Write the staged rows to the scratch folder, for loads that read them multiple times."""
    output = Output(new_scratch_path(spark, "staged"))
    output.write(load_staged_rows(spark, folder))
    return output


def load_dated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Join the fact table to the date dimension, dropping rows with no matching month."""
    facts_df, dates_df = read_facts_and_dimensions(spark, folder, "dates")
    return facts_df.join(dates_df, "date_id")


def write_regional_forecast(spark: SparkSession, folder: str) -> Output:
    """Forecast each region and write the result to the scratch folder."""
    output = Output(new_scratch_path(spark, "regional-forecast"))
    forecast.forecast_tables(load_dated_facts(spark, folder), ["region_id"], output)
    return output
