"""Read CSV files that are too large for a single task.

Spark's CSV reader cannot split a file whose quoted fields may contain line breaks. This module
splits such files on record boundaries and returns the same rows as the built-in reader.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rxmill.functions import csv_text
from rxmill.functions.evaluation import with_optimizer_barrier
from rxmill.schemas import TEXT
from rxmill.sources import filesystem, landing

LARGE_BYTES = 32 * 1024 * 1024


def needs_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds both ``LARGE_BYTES`` and twice the average bytes per core."""
    total_bytes = filesystem.get_size_in_bytes(spark, path)
    if total_bytes <= LARGE_BYTES:
        return False
    max_file_bytes = _read_binary_files(spark, path).agg(F.max("length")).first()[0]
    return max_file_bytes > max(
        LARGE_BYTES, 2 * total_bytes // spark.sparkContext.defaultParallelism
    )


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a malformed record."""
    parent_dir = filesystem.qualify_path(spark, path).rpartition("/")[0]
    splits_df = landing.read_csv_splits(
        landing.to_file_listing(_read_binary_files(spark, path), parent_dir), parent_dir
    )
    content = F.col("content")
    fields = F.col("fields")
    num_columns = F.lit(len(schema))
    header = F.transform(
        csv_text.fields(csv_text.first_record(content)), _parse_column_name
    )
    expected_header = F.lit([name.lower() for name in schema.names])
    records = (
        F.when(
            content.isNull(),
            _raise_file_error("The CSV file is not UTF-8 or has a malformed record"),
        )
        .when(
            header != expected_header,
            _raise_file_error("The CSV header does not conform to the schema"),
        )
        .otherwise(csv_text.records(content, num_columns))
    )
    validated_fields = F.when(F.size(fields) == num_columns, fields).otherwise(
        _raise_file_error("A CSV record is too short")
    )
    values = (_parse_field_value(fields[i], field) for i, field in enumerate(schema))
    return (
        splits_df.select("filename", F.posexplode(records).alias("number", "record"))
        .filter("number > 0")
        .withColumn("fields", csv_text.fields(F.col("record")))
        .withColumn("fields", validated_fields)
        .select(with_optimizer_barrier(*values))
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, format="binaryFile")


def _parse_column_name(field: Column) -> Column:
    return F.lower(csv_text.unquote(field))


def _parse_field_value(field: Column, struct_field: StructField) -> Column:
    """Unquote and cast a field. An empty field is null; a quoted empty string stays ``''``."""
    unquoted = csv_text.unquote(field)
    has_value = (field if struct_field.dataType == TEXT else unquoted) != ""
    return (
        F.when(has_value, unquoted).cast(struct_field.dataType).alias(struct_field.name)
    )


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message}: "), "filename"))
