"""The star schema: five Parquet tables in one data folder, registered in the Spark SQL catalog."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxmill import schemas
from rxmill.session import run_concurrently
from rxmill.sources import filesystem
from rxmill.sources.tables import TableLoad, ParquetTable, read_tables, get_table

log = logging.getLogger(__name__)


class Warehouse:
    """The tables ``dates``, ``regions``, ``drugs``, ``prescriptions`` and ``forecasts``.

    ``database`` is the database name in the Spark catalog. The default is derived from the folder,
    so two warehouses in one session do not collide. Pass a wider ``fact_schema`` to store extra
    columns in the fact table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        fact_schema: StructType = schemas.PRESCRIPTIONS_SCHEMA,
    ) -> None:
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        folder_hash = hashlib.sha256(self.folder.encode()).hexdigest()[:12]
        self.database = database or f"prescribing_{folder_hash}"
        self._schemas = {**schemas.TABLE_SCHEMAS, "prescriptions": fact_schema}
        self._is_registered = False

    def create(self) -> Warehouse:
        """Create any missing tables and register all five in the catalog."""
        if self._is_registered:
            return self
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": self.database, "folder": f"{self.folder}/_catalog"},
        )
        run_concurrently(
            self.spark,
            (partial(self._create, name) for name in schemas.WAREHOUSE_TABLES),
        )
        self._is_registered = True
        return self

    def copy_from(
        self, folder: str, names: Sequence[str] = schemas.WAREHOUSE_TABLES
    ) -> Warehouse:
        """Initialise a new warehouse by copying tables from a data folder, preserving their ids."""
        if filesystem.exists(self.spark, self.folder):
            raise FileExistsError(
                f"A copy needs a new folder, but {self.folder} exists"
            )

        def copy_table(name: str) -> None:
            self.table(name).append(get_table(self.spark, folder, name).read())

        run_concurrently(self.spark, (partial(copy_table, name) for name in names))
        return self.create()

    def table(self, name: str) -> ParquetTable:
        """Return the named warehouse table."""
        return ParquetTable(
            self.spark, f"{self.folder}/{name}.parquet", self._schemas[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def dimensions(self) -> list[DataFrame]:
        """Read the current ``dates``, ``regions`` and ``drugs`` dimensions for joining."""
        return read_tables(self.spark, self.folder, *schemas.DIMENSION_TABLES)

    def next_id(self, name: str) -> int:
        """Return a table's next surrogate key, above both its own ids and orphaned foreign keys."""
        id_column = schemas.ID_COLUMNS[name]
        tables = map(self.table, schemas.WAREHOUSE_TABLES)
        return 1 + max(
            t.highest_ids()[id_column] for t in tables if id_column in t.schema.names
        )

    def append(self, name: str, df: DataFrame) -> TableLoad:
        """Append rows to a table."""
        load = self.table(name).append(df)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        log.info("%s: %d rows inserted", name, load.rows)
        return load

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table and read the new rows back."""
        written_df = self.table(name).replace(df)
        self._point_catalog_at_current_rows(name)
        return written_df

    def _create(self, name: str) -> None:
        table = self.table(name)
        full_name = f"{self.database}.{name}"
        table.create()
        if self.spark.catalog.tableExists(full_name):
            self._point_catalog_at_current_rows(name)
        else:
            self.spark.catalog.createTable(
                full_name,
                table.location(),
                "parquet",
                table.schema,
                recursiveFileLookup="true",
            )

    def _point_catalog_at_current_rows(self, name: str) -> None:
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            {"name": f"{self.database}.{name}", "folder": self.table(name).location()},
        )
