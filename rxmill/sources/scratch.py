"""Scratch storage that is shared by all executors and survives executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.evaluation import constant
from rxmill.session import is_local
from rxmill.sources import filesystem

BROADCAST_SETTING = "spark.rxmill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Repetitive rows compress to almost nothing on disk, but each still needs a hash table entry.
MIN_ROW_BYTES = 8

# monotonically_increasing_id() is the partition ID followed by this many bits of row index.
ROW_BITS = 33


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Results are read lazily from these paths, so the library leaves clearing them to the cluster.
    """
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/rxmill/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to scratch storage and read them back, freezing them and truncating lineage."""
    return _written(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when a query ends, not at garbage collection."""
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_value)


def materialize_lookup(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint if it is small enough.

    A larger one falls back to a shuffle join with the same result. The threshold is set by
    ``spark.rxmill.maxBroadcastBytes``.
    """
    materialized_df, is_broadcastable = materialize_and_check_size(rows, purpose)
    return F.broadcast(materialized_df) if is_broadcastable else materialized_df


def materialize_and_check_size(rows: DataFrame, purpose: str) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether they are small enough to broadcast."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    observation = Observation()
    materialized_df = _written(
        rows.observe(observation, F.count("*").alias("rows")), path
    )
    estimated_bytes = max(
        filesystem.get_size_in_bytes(spark, path),
        MIN_ROW_BYTES * observation.get["rows"],
    )
    threshold = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return materialized_df, estimated_bytes <= threshold


def numbered(rows: DataFrame, id_col: str, first_id: int) -> DataFrame:
    """Materialize rows and assign consecutive IDs from ``first_id``, in partition order."""
    materialized_df = materialize(
        rows.withColumn(id_col, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(id_col, ROW_BITS)
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    partition_sizes = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = constant(
        [*itertools.accumulate(partition_sizes, initial=first_id)], "array<long>"
    )
    return materialized_df.withColumn(
        id_col, offsets[partition_id] + F.col(id_col) % 2**ROW_BITS
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxmill-"))
    return sc.getCheckpointDir()
