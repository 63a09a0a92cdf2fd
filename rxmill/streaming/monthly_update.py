"""Refresh the national forecast and publish the star schema after new files are loaded."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill import schemas
from rxmill.jobs.publish import publish
from rxmill.operators import forecasting, totals
from rxmill.sources import filesystem
from rxmill.sources.database import Database
from rxmill.sources.scratch import materialize
from rxmill.sources.tables import ParquetTable
from rxmill.sources.warehouse import Warehouse


def refresh_national_forecast(
    warehouse: Warehouse, database: Database | None = None
) -> DataFrame:
    """Rebuild the warehouse's ``national_forecast`` table if it is stale, and return it.

    The table is fully overwritten, and a marker file records the latest fact load it covers. If a
    run stops after loading, the next one completes the refresh; with no new loads, nothing is
    refitted. If ``database`` is given, missing dimension and fact rows are published to it with
    foreign key constraints.
    """
    spark = warehouse.spark
    path = f"{warehouse.folder}/national_forecast.parquet"
    table = ParquetTable(spark, path, schemas.CURRENT_FORECAST_SCHEMA)
    marker = f"_COVERS_LOAD_{max(warehouse.table('prescriptions').loads(), default=0)}"
    if not filesystem.exists(spark, f"{table.location()}/{marker}"):
        _rebuild_forecast(warehouse, table)
        filesystem.touch(spark, f"{table.location()}/{marker}")
    if database:
        star_tables = {
            name: warehouse.read(name)
            for name in (*schemas.DIMENSION_TABLES, "prescriptions")
        }
        publish(star_tables, replace(database, foreign_keys=True))
    return table.read()


def _rebuild_forecast(warehouse: Warehouse, table: ParquetTable) -> None:
    facts_by_month = warehouse.read("prescriptions").groupBy("date_id")
    totals_df = facts_by_month.agg(
        *totals.sum_aggregates(), F.count("*").alias("fact_rows")
    )
    monthly_df = materialize(
        totals_df.join(warehouse.read("dates"), "date_id"), "national-months"
    )
    forecast_df = forecasting.build_forecast_table(
        forecasting.collect_histories(monthly_df)
    )
    with_counts_df = forecast_df.join(
        monthly_df.select("year_month", "fact_rows"), "year_month", "left"
    )
    table.replace(with_counts_df.fillna({"fact_rows": 0}))
