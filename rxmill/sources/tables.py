"""Parquet tables in a data folder, each at ``<folder>/<name>.parquet``.

An externally produced table is a plain Parquet file or folder. A table written by this library is
laid out as ``version=N/load=M``: an append commits a new load, and an overwrite commits a new
version. Both are atomic, and existing data is never rewritten. A single writer is assumed.

Each load records the maximum ids so far in a metadata file, and its facts are partitioned by
month. The next load therefore only needs to read the months that it contains.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmill import schemas
from rxmill.sources import filesystem

COMPLETE_MARKER = "_COMPLETE"
HIGHEST_IDS_NOTE = "_HIGHEST_IDS"

# Marks a table whose loads are partitioned by month. The data files still include ``date_id``, for
# tools that do not support partition discovery.
BY_MONTH_MARKER = "_BY_MONTH"
MONTH_FOLDER = "month_id"

# By default a file stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = "36500d"

# Lookup tables whose size depends on the calendar or the drug list rather than on data volume.
LOOKUP_TABLES = ("dates", "drugs", "substance_list")
MAX_BROADCAST_BYTES = 4 * 1024 * 1024

# Tables whose rows are whole pages or files, mapped to their keys. Spark's minimum split size is
# 4 MiB, but this text compresses so well that 64 KiB already justifies a separate task.
TEXT_TABLES = {"portal_responses": ("url",), "landed_files": schemas.FILE_KEY}
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TEXT_TASK_BYTES = 64 * 1024


@dataclass(frozen=True)
class TableLoad:
    """The load number and row count of one append to a table."""

    number: int
    rows: int


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not filesystem.exists(self.spark, self.path):
            filesystem.make_dirs(self.spark, f"{self.path}/version=1")
            if "date_id" in self.schema.names[1:]:
                filesystem.touch(self.spark, f"{self.path}/{BY_MONTH_MARKER}")

    def location(self) -> str:
        """Return the path of the folder or file that holds the current version."""
        for version in sorted(self._numbers(self.path, "version"), reverse=True):
            folder = f"{self.path}/version={version}"
            if version == 1 or filesystem.exists(
                self.spark, f"{folder}/{COMPLETE_MARKER}"
            ):
                return folder
        return self.path

    def loads(self) -> list[int]:
        """Return the load numbers in the current version."""
        return self._numbers(self.location(), "load")

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later loads are not visible in the result."""
        return self._scan(self.schema).drop("load")

    def read_marking(self, load: TableLoad | None, flag_column: str) -> DataFrame:
        """Read the table with a boolean column that flags the rows added by the given load."""
        df = self._scan(
            schemas.concat_schemas(self.schema, schemas.build_schema(load=schemas.INT))
        )
        is_from_load = F.col("load") == load.number if load else F.lit(False)
        return df.withColumn(flag_column, is_from_load).drop("load")

    def highest_ids(self) -> dict[str, int]:
        """Return the maximum value of each id column, floored at zero.

        Uses the latest load's metadata file, and only scans the table if there is none.
        """
        folder, loads = self.location(), self.loads()
        if not self._id_columns() or (folder != self.path and not loads):
            return dict.fromkeys(self._id_columns(), 0)
        metadata_path = f"{folder}/load={max(loads, default=0)}/{HIGHEST_IDS_NOTE}"
        if loads and filesystem.exists(self.spark, metadata_path):
            return json.loads(filesystem.read_text(self.spark, metadata_path))
        return (
            self.read()
            .agg(*(_max_id(name, 0) for name in self._id_columns()))
            .first()
            .asDict()
        )

    def append(self, rows: DataFrame) -> TableLoad:
        """Append rows by writing them to a staging folder and committing with an atomic rename.

        A plain append could also commit task output left behind by an earlier, killed run.
        """
        folder = self._writable_location()
        staging_path = f"{folder}/_unpublished-{uuid.uuid4().hex}"
        row_count = self._write(
            schemas.conform_to_schema(rows, self.schema),
            staging_path,
            self.highest_ids(),
        )
        load_number = max(self.loads(), default=0) + 1
        filesystem.rename(self.spark, staging_path, f"{folder}/load={load_number}")
        return TableLoad(load_number, row_count)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with a new version and read it back.

        ``rows`` may be derived from the current version. Columns that are not in the schema are
        stored with the new version, but ``read`` omits them.
        """
        self._writable_location()
        folder = f"{self.path}/version={max(self._numbers(self.path, 'version')) + 1}"
        extra_fields = StructType(
            [field for field in rows.schema if field.name not in self.schema.names]
        )
        full_schema = schemas.concat_schemas(self.schema, extra_fields)
        self._write(
            schemas.conform_to_schema(rows, full_schema),
            f"{folder}/load=1",
            self.highest_ids(),
        )
        filesystem.touch(self.spark, f"{folder}/{COMPLETE_MARKER}")
        return self._scan(full_schema).drop("load")

    def _writable_location(self) -> str:
        self.create()
        folder = self.location()
        if folder == self.path:
            raise ValueError(
                f"{self.path} was delivered by another tool; write to a copy of it"
            )
        return folder

    def _write(self, rows: DataFrame, folder: str, highest_ids: dict[str, int]) -> int:
        """Write one load and its max-id metadata file, and return the row count."""
        is_partitioned = self._is_by_month()
        observation = Observation()
        if is_partitioned:
            rows = rows.withColumn(MONTH_FOLDER, F.col("date_id")).hint(
                "rebalance", MONTH_FOLDER
            )
            rows = rows.sortWithinPartitions(MONTH_FOLDER, "drug_id", "region_id")
        max_id_exprs = (
            _max_id(name, previous_max) for name, previous_max in highest_ids.items()
        )
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), *max_id_exprs
        )
        observed_df.write.parquet(
            folder, partitionBy=MONTH_FOLDER if is_partitioned else None
        )
        metadata = {name: observation.get[name] for name in highest_ids}
        filesystem.write_text(
            self.spark, f"{folder}/{HIGHEST_IDS_NOTE}", json.dumps(metadata)
        )
        return observation.get["rows"]

    def _scan(self, schema: StructType) -> DataFrame:
        if not self._is_by_month():
            return self.spark.read.schema(schema).parquet(self.location())
        read_schema = schemas.concat_schemas(
            schema, schemas.build_schema(**{MONTH_FOLDER: schemas.BIGINT})
        )
        df = self.spark.read.schema(read_schema).parquet(self.location())
        return df.withColumn("date_id", F.col(MONTH_FOLDER)).drop(MONTH_FOLDER)

    def _is_by_month(self) -> bool:
        marker = f"{self.path}/{BY_MONTH_MARKER}"
        return "date_id" in self.schema.names[1:] and filesystem.exists(
            self.spark, marker
        )

    def _id_columns(self) -> list[str]:
        return [
            name for name in self.schema.names if name in schemas.ID_COLUMNS.values()
        ]

    def _numbers(self, folder: str, column: str) -> list[int]:
        return [
            int(value)
            for value in filesystem.list_partition_values(self.spark, folder, column)
        ]


def get_table(spark: SparkSession, folder: str, name: str) -> ParquetTable:
    """Return the named table in a data folder."""
    return ParquetTable(spark, f"{folder}/{name}.parquet", schemas.TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for querying.

    A lookup table gets a broadcast hint if its files are small enough, which avoids a skewed
    shuffle on a dominant drug or month. Larger lookup tables use a shuffle join.
    """
    table = get_table(spark, folder, name)
    filesystem.require_path(spark, table.path, f"{name} table")
    if (
        name in LOOKUP_TABLES
        and filesystem.get_size_in_bytes(spark, table.path) <= MAX_BROADCAST_BYTES
    ):
        return F.broadcast(table.read())
    return table.read()


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one data folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of pages or files for parsing."""
    return repartition_text_table(read_table(spark, folder, name), folder, name)


def repartition_text_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Repartition rows from the named table of pages or files for parallel parsing."""
    path = get_table(df.sparkSession, folder, name).path
    return repartition_for_parsing(df, path, *TEXT_TABLES[name])


def repartition_for_parsing(df: DataFrame, path: str, *key: str) -> DataFrame:
    """Repartition by key if the scan would underuse the cores; large tables are left unchanged."""
    spark = df.sparkSession
    size_bytes = filesystem.get_size_in_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TEXT_TASK_BYTES
    )
    scan_partitions = size_bytes // MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_partitions, *key) if num_partitions > scan_partitions else df
    )


def read_facts_and_dimensions(
    spark: SparkSession, folder: str, *dimensions: str
) -> list[DataFrame]:
    """Read the fact table from a data folder, followed by the named dimensions."""
    return read_tables(spark, folder, "prescriptions", *dimensions)


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five warehouse tables from a data folder, keyed by name."""
    return {name: read_table(spark, folder, name) for name in schemas.WAREHOUSE_TABLES}


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only table as a stream, processing each new Parquet file once."""
    filesystem.require_path(spark, f"{folder}/{name}.parquet", f"{name} table")
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=ANY_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # A file stream only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def _max_id(id_column: str, previous_max: int) -> Column:
    return F.greatest(F.max(id_column), F.lit(previous_max)).alias(id_column)
