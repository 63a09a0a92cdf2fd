"""Run a streaming query over all currently available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def process_available(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> int:
    """Call ``process_batch`` on each available micro-batch and return the number of rows it read.

    Progress is checkpointed in ``checkpoint_dir``. An interrupted batch is replayed with the same
    rows and batch id, so ``process_batch`` must be idempotent.
    """
    observed_df = stream_df.observe("handed_over", F.count("*").alias("rows"))
    writer = observed_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    batch_metrics = (
        progress.observedMetrics.get("handed_over") for progress in query.recentProgress
    )
    return sum(metrics["rows"] for metrics in batch_metrics if metrics)
