"""Incrementally maintained aggregates that accept arbitrarily late data.

Late rows are never dropped, so a watermark could not evict any state and a state store would grow
without bound. The output table holds the state instead. Each micro-batch is aggregated separately
and merged with the stored totals of the month partitions it affects; other partitions are not read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, StructType

from rxmill import schemas
from rxmill.functions import months
from rxmill.operators import downloads, staging
from rxmill.schemas import BIGINT, GRAIN, TIMESTAMP_NTZ, TEXT
from rxmill.sources import filesystem
from rxmill.sources.scratch import materialize
from rxmill.streaming.batches import process_available

STAGED_TOTALS_SCHEMA = schemas.concat_schemas(
    schemas.STAGED_SCHEMA,
    schemas.build_schema(
        source_rows=BIGINT,
        last_landed_at=TIMESTAMP_NTZ,
        unrounded_nic=DecimalType(24, 6),
    ),
)
DOWNLOAD_STATUS_SCHEMA = schemas.build_schema(
    site=TEXT,
    year_month=TEXT,
    attempts=BIGINT,
    failures=BIGINT,
    completed=BooleanType(),
    first_success_at=TIMESTAMP_NTZ,
    last_attempt_at=TIMESTAMP_NTZ,
)


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A Parquet table at ``<folder>/table``, partitioned by month and updated from a stream.

    ``summarise`` aggregates a micro-batch into totals, and ``merge`` reduces totals to one row per
    key.
    """

    folder: str
    schema: StructType
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def follow(self, stream_df: DataFrame) -> DataFrame:
        """Merge in the rows that have arrived since the last run, and return the table."""
        filesystem.make_dirs(stream_df.sparkSession, self._table)
        process_available(stream_df, self._add, self._progress)
        return self._stored(stream_df.sparkSession).drop("month")

    @property
    def _table(self) -> str:
        return f"{self.folder}/table"

    @property
    def _progress(self) -> str:
        return f"{self.folder}/progress"

    def _stored(self, spark: SparkSession) -> DataFrame:
        read_schema = schemas.concat_schemas(
            self.schema, schemas.build_schema(month=TEXT)
        )
        return spark.read.schema(read_schema).parquet(self._table)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite the month partitions affected by a batch. The first batch needs no merge."""
        totals_df = schemas.conform_to_schema(self.summarise(batch_df), self.schema)
        merged_df = self._merged_once(totals_df, batch_id) if batch_id else totals_df
        partitioned_df = merged_df.withColumn("month", _month_partition()).hint(
            "rebalance", F.col("month")
        )
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._table, mode="overwrite", partitionBy="month")

    def _merged_once(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the merged totals for the affected months, saving them before the table changes.

        A replayed batch reuses the saved result and only repeats the write, which avoids double
        counting and repairs any partially written partitions.
        """
        spark = totals_df.sparkSession
        merged_path = f"{self._progress}/merged"
        marker = f"{merged_path}/_BATCH_{batch_id}"
        if not filesystem.exists(spark, marker):
            totals_df = materialize(totals_df, "batch-totals")
            # Safe to collect: the number of months is bounded regardless of the row count.
            affected_months = [
                month
                for (month,) in totals_df.select(_month_partition())
                .distinct()
                .collect()
            ]
            existing_df = (
                self._stored(spark)
                .filter(F.col("month").isin(affected_months))
                .drop("month")
            )
            merged_df = schemas.conform_to_schema(
                self.merge(totals_df.union(existing_df)), self.schema
            )
            merged_df.write.parquet(merged_path, mode="overwrite")
            filesystem.touch(spark, marker)
        return spark.read.schema(self.schema).parquet(merged_path)


def update_staged_totals(
    lines_df: DataFrame, substances: staging.Substances, folder: str
) -> DataFrame:
    """Merge new lines into the staged table in ``folder``, and return that table.

    The unrounded cost is stored alongside the rounded one, so the result matches a single batch run.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        last_landed_at = F.max("landed_at").alias("last_landed_at")
        return _finalize_staged_totals(
            staging.aggregate_exact_sums(batch_df, substances, also=[last_landed_at])
        )

    table = IncrementalAggregateTable(
        folder, STAGED_TOTALS_SCHEMA, aggregate_batch, _merge_staged_totals
    )
    return table.follow(lines_df).drop("unrounded_nic")


def update_download_status(log_df: DataFrame, folder: str) -> DataFrame:
    """Merge new download log rows into the status table in ``folder``, and return that table."""
    aggregators = downloads.download_status, downloads.merge_download_status
    return IncrementalAggregateTable(
        folder, DOWNLOAD_STATUS_SCHEMA, *aggregators
    ).follow(log_df)


def _finalize_staged_totals(sums_df: DataFrame) -> DataFrame:
    return staging.round_staged_sums(sums_df.withColumn("unrounded_nic", F.col("nic")))


def _merge_staged_totals(parts: DataFrame) -> DataFrame:
    return _finalize_staged_totals(
        parts.groupBy(*GRAIN).agg(
            F.sum("items").alias("items"),
            F.sum("unrounded_nic").alias("nic"),
            F.sum("source_rows").alias("source_rows"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
    )


def _month_partition() -> Column:
    """Return a row's partition value. Invalid months share one partition to limit cardinality."""
    month = F.col("year_month")
    return F.when(
        months.is_period(month) | months.is_month_label(month), month
    ).otherwise("other")
