"""Load job: load staged rows and forecasts into the warehouse.

Each step inserts only rows missing from the target table, and dimensions are loaded before the
facts that reference them. An interrupted load can therefore be completed by rerunning it.
"""

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rxmill import schemas
from rxmill.operators import loading, totals
from rxmill.operators.totals import or_zero, sum_where
from rxmill.session import run_concurrently
from rxmill.sources.outputs import Output
from rxmill.sources.scratch import numbered
from rxmill.sources.tables import TableLoad
from rxmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Per-table load results, and the number of staged rows skipped for a missing dimension id."""

    loads: dict[str, TableLoad]
    rows_unresolved: int

    @property
    def inserted(self) -> dict[str, int]:
        """Rows inserted per table."""
        return {table: load.rows for table, load in self.loads.items()}


@dataclass(frozen=True)
class MergeReport:
    """Forecast row counts per upsert action. ``rows`` is the merged table with each row's action."""

    inserted: int
    replaced: int
    kept: int
    rows: DataFrame = field(repr=False, compare=False)


def load(
    warehouse: Warehouse, staged: Output, forecast: Output | None = None
) -> LoadReport:
    """Load the required staged output and, if it exists, the national forecast output."""
    staged_df = staged.read(warehouse.spark, schemas.STAGED_SCHEMA)
    warehouse.create()
    steps = [
        partial(load_staged, warehouse, staged_df),
        partial(load_forecast, warehouse, forecast, national=True),
    ]
    report, forecast_load = run_concurrently(warehouse.spark, steps)
    if forecast_load:
        return LoadReport(
            {**report.loads, "forecasts": forecast_load}, report.rows_unresolved
        )
    return report


def load_staged(warehouse: Warehouse, staged: DataFrame) -> LoadReport:
    """Insert new dimension members, then new facts. ``staged`` is scanned more than once."""
    dimension_loads = load_dimensions(warehouse, staged)
    fact_report = load_facts(warehouse, staged)
    return LoadReport(
        {**dimension_loads, **fact_report.loads}, fact_report.rows_unresolved
    )


def load_dimensions(warehouse: Warehouse, staged: DataFrame) -> dict[str, TableLoad]:
    """Insert new months, regions and drugs. Existing members keep their surrogate keys."""

    def load_dimension(name: str) -> TableLoad:
        return _insert_new_rows(warehouse, name, loading.members(staged, name))

    loads = run_concurrently(
        warehouse.spark,
        (partial(load_dimension, name) for name in schemas.DIMENSION_TABLES),
    )
    return dict(zip(schemas.DIMENSION_TABLES, loads))


def load_facts(warehouse: Warehouse, staged: DataFrame) -> LoadReport:
    """Insert staged rows that match a known month, region and drug and have no existing fact.

    Existing facts are read only for the staged months, so the cost of a monthly load does not grow
    with the table's history.
    """
    dates, regions, drugs = warehouse.dimensions()
    staged_months = staged.select("year_month").distinct().join(dates, "year_month")
    new_df = loading.find_new_rows(
        loading.deduplicate_by_key(
            loading.with_dimension_ids(staged, dates, regions, drugs), "prescriptions"
        ),
        totals.filter_by_dimension(
            warehouse.read("prescriptions"), staged_months, "date_id"
        ),
        "prescriptions",
    )
    observation = Observation()
    is_resolved = loading.has_dimension_ids()
    observed_df = new_df.observe(
        observation, or_zero(sum_where(~is_resolved, "times_offered")).alias("skipped")
    )
    fact_load = _append_with_ids(
        warehouse, "prescriptions", observed_df.filter(is_resolved)
    )
    if skipped := observation.get["skipped"]:
        log.warning(
            "Skipped %d staged rows whose month, region or drug has no id", skipped
        )
    return LoadReport({"prescriptions": fact_load}, skipped)


def load_forecast(
    warehouse: Warehouse, output: Output | None, national: bool
) -> TableLoad | None:
    """Insert forecast months that are not yet in the table. No-op if there is no forecast output."""
    forecast_df = _read_forecast(warehouse, output, national)
    if forecast_df is None:
        return None
    return _insert_new_rows(
        warehouse.create(),
        "forecasts",
        loading.deduplicate_by_key(forecast_df, "forecasts"),
    )


def upsert_forecast(
    warehouse: Warehouse, output: Output | None, national: bool
) -> MergeReport | None:
    """Upsert a forecast output into the table, so that new actuals replace stale months.

    Readers see the merged table only once it is fully written, so an interrupted run loses no data.
    """
    forecast_df = _read_forecast(warehouse, output, national)
    if forecast_df is None:
        return None
    observation = Observation()
    count_aggs = (
        F.count_if(F.col("action") == action).alias(action)
        for action in loading.UPSERT_ACTIONS
    )
    merged_df = loading.upsert_forecasts(
        warehouse.create().read("forecasts"), forecast_df
    )
    is_new = F.col("action") == loading.ACTION_INSERTED
    inserted_df = numbered(
        merged_df.filter(is_new), "forecast_id", warehouse.next_id("forecasts")
    )
    with_ids = merged_df.filter(~is_new).union(inserted_df)
    written_df = warehouse.replace(
        "forecasts", with_ids.observe(observation, *count_aggs)
    )
    report = MergeReport(**observation.get, rows=written_df)
    log.info("forecasts: %s", report)
    return report


def _insert_new_rows(
    warehouse: Warehouse, table: str, deduplicated_df: DataFrame
) -> TableLoad:
    return _append_with_ids(
        warehouse,
        table,
        loading.find_new_rows(deduplicated_df, warehouse.read(table), table),
    )


def _append_with_ids(warehouse: Warehouse, table: str, new_df: DataFrame) -> TableLoad:
    target_columns = [
        name for name in new_df.columns if name in warehouse.table(table).schema.names
    ]
    with_ids = numbered(
        new_df.select(target_columns),
        schemas.ID_COLUMNS[table],
        warehouse.next_id(table),
    )
    return warehouse.append(table, with_ids)


def _read_forecast(
    warehouse: Warehouse, output: Output | None, national: bool
) -> DataFrame | None:
    if output is None or not output.exists(warehouse.spark):
        log.warning("There is no forecast output, so the forecast table stays as it is")
        return None
    if not national:
        return output.read(warehouse.spark, schemas.REGIONAL_FORECAST_SCHEMA)
    national_df = output.read(warehouse.spark, schemas.NATIONAL_FORECAST_SCHEMA)
    return national_df.withColumn(
        "region_id", F.lit(schemas.NATIONAL_REGION_ID).cast("long")
    )
