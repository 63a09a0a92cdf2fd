"""Refresh job: run collect, combine, stage, forecast and load, from source pages to warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxmill.jobs import collect, combine, forecast, load, stage
from rxmill.operators.discovery import FIRST_MONTH
from rxmill.operators.staging import Substances
from rxmill.schemas import STAGED_SCHEMA
from rxmill.sources.landing import LandingZone
from rxmill.sources.outputs import Output
from rxmill.sources.warehouse import Warehouse


class NoUsableFilesError(RuntimeError):
    """No usable file was collected, so downstream stages could only reprocess a stale extract."""


@dataclass(frozen=True)
class Handovers:
    """Intermediate output locations, which allow each stage to be run independently."""

    combined: Output
    staged: Output
    forecast: Output

    @classmethod
    def under(cls, folder: str, file_format: str = "parquet") -> "Handovers":
        """Define the three outputs as subdirectories of ``folder``."""
        names = ("combined", "staged", "forecast")
        return cls(*(Output(f"{folder}/{name}", file_format) for name in names))


@dataclass(frozen=True)
class RefreshReport:
    """The report of each stage after collection."""

    combined: combine.CombineReport
    staged: stage.StagingReport
    forecast: forecast.NationalReport
    loaded: load.LoadReport


def refresh(
    responses: DataFrame,
    substances: Substances,
    zone: LandingZone,
    outputs: Handovers,
    warehouse: Warehouse,
    start_month: str = FIRST_MONTH,
    replace_forecast: bool = False,
) -> RefreshReport:
    """Run all stages in order, stopping at the first failure.

    The pipeline is idempotent: each stage either overwrites its output or inserts only new rows, so
    a rerun or a restart after a failure produces the same warehouse state. Existing forecast months
    are left unchanged unless ``replace_forecast`` is set, which upserts the new forecast.
    """
    spark = warehouse.spark
    outcomes = collect.collect(responses, zone, start_month)
    combine_report = combine.combine(
        collect.get_collected_files(zone, outcomes), outputs.combined
    )
    if not combine_report.files_read:
        raise NoUsableFilesError(
            f"None of the {combine_report.files_failed} collected files is usable"
        )
    staging_report = stage.stage(
        combine.read_combined(spark, outputs.combined), substances, outputs.staged
    )
    forecast_report = forecast.forecast_national(
        outputs.staged.read(spark, STAGED_SCHEMA), outputs.forecast
    )
    load_report = load.load(warehouse, outputs.staged, outputs.forecast)
    if replace_forecast:
        load.upsert_forecast(warehouse, outputs.forecast, national=True)
    return RefreshReport(combine_report, staging_report, forecast_report, load_report)
