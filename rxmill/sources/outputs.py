"""Stage outputs: directories of Parquet or CSV files for downstream stages or external tools."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxmill.sources import filesystem, large_csv
from rxmill.sources.scratch import materialize

FORMATS = ("parquet", "csv")

_CSV_OPTIONS = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Disable enforceSchema so that a header mismatch fails instead of silently swapping columns.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class Output:
    """The path and file format of a stage's output."""

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"Unknown format {self.format!r}; choose one of {FORMATS}")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether a complete output exists; files left by a failed write do not count."""
        is_incomplete = filesystem.is_incomplete_write(spark, self.path)
        return filesystem.has_data(spark, self.path) and not is_incomplete

    def write(self, rows: DataFrame) -> None:
        """Write the rows, overwriting previous Spark output but no other files. CSV gets a header."""
        if not filesystem.has_only_spark_output(rows.sparkSession, self.path):
            raise FileExistsError(
                f"{self.path} is not an earlier output; choose another path"
            )
        options = _SUCCESS_MARKER_OPTIONS | (
            _CSV_WRITE_OPTIONS if self.format == "csv" else {}
        )
        rows.write.save(self.path, format=self.format, mode="overwrite", **options)

    def write_if(self, rows: DataFrame, should_publish: Callable[[], bool]) -> None:
        """Compute the rows once into a staging path, then publish them if ``should_publish()``."""
        spark = rows.sparkSession
        if filesystem.exists(spark, self.path):
            staged_df = materialize(rows, "unpublished")
            if should_publish():
                self.write(staged_df)
            return
        parent_dir = filesystem.qualify_path(spark, self.path).rpartition("/")[0]
        staging_output = Output(
            f"{parent_dir}/_unpublished-{uuid.uuid4().hex}", self.format
        )
        staging_output.write(rows)
        if should_publish():
            filesystem.rename(spark, staging_output.path, self.path)

    def column_names(self, spark: SparkSession) -> list[str]:
        """Return the column names from the CSV header or Parquet footer without reading rows."""
        self._require(spark)
        options = _CSV_OPTIONS if self.format == "csv" else {}
        return spark.read.load(self.path, format=self.format, **options).columns

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the output with an explicit schema; raise ``FileNotFoundError`` if it is missing."""
        self._require(spark)
        if self.format == "parquet":
            return spark.read.schema(schema).parquet(self.path)
        if large_csv.needs_splitting(spark, self.path):
            return large_csv.read(spark, self.path, schema)
        # With a nullValue that never matches, an empty field is null and a quoted one stays ''.
        return spark.read.csv(
            self.path, schema, nullValue=uuid.uuid4().hex, **_CSV_READ_OPTIONS
        )

    def _require(self, spark: SparkSession) -> None:
        if not self.exists(spark):
            raise FileNotFoundError(
                f"No whole input at {self.path}; run the stage that writes it"
            )
