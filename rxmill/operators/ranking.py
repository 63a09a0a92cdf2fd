"""Top-N, argmin/argmax and row numbering helpers. Ties are broken by name in ascending order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.sources.scratch import materialize


def top(df: DataFrame, score: Column, name: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by descending score, excluding rows with a null score."""
    return df.filter(score.isNotNull()).orderBy(score.desc(), name).limit(limit)


def lowest(score: Column, name: str, *details: str | Column) -> Column:
    """Build an argmin aggregate: a struct with the name and details of the lowest-scoring row."""
    return F.min(
        F.when(score.isNotNull(), F.struct(score.alias("score"), name, *details))
    )


def highest(score: Column, name: str, *details: str | Column) -> Column:
    """Build an argmax aggregate: a struct with the name and details of the highest-scoring row."""
    return lowest(-score, name, *details)


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, given a total ordering. Scales to groups of any size.

    A window partitioned by group would sort each group in a single task. Instead, rows are
    range-partitioned and numbered in parallel, then offset by the group's row count in preceding
    partitions. The partitions are materialized first because range boundaries are sampled and must
    not change between reads.
    """
    range_partitioned = df.repartitionByRange(F.col(group_col), *order_by)
    materialized = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id()), "ranked-slices"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    )
    offsets = (
        materialized.groupBy(group_col, "slice")
        .count()
        .select(
            group_col, "slice", (cumulative_count - F.col("count")).alias("rows_before")
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "slice").orderBy(*order_by)
    )
    return materialized.join(offsets, [group_col, "slice"]).select(
        *df.columns, (F.col("rows_before") + local_row_number).alias(output_col)
    )
