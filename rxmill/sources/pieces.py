"""Split large CSV files so that tasks read them in parallel and none loads an entire file.

A split consists of the lines that begin in the byte range ``[start, stop)`` of a file, preceded by
a ``prefix`` that repeats the header. Each split can therefore be parsed as a standalone CSV file.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions import csv_text
from rxmill.schemas import (
    BIGINT,
    FILE_KEY,
    FILE_LISTING_SCHEMA,
    TEXT,
    concat_schemas,
    conform_to_schema,
    build_schema,
)
from rxmill.sources.scratch import materialize

FILE_SPLIT_SCHEMA = concat_schemas(
    FILE_LISTING_SCHEMA, build_schema(start=BIGINT, stop=BIGINT, prefix=TEXT)
)

# Takes file splits and adds a ``content`` column, which is null for invalid text.
SplitReader = Callable[[DataFrame], DataFrame]


def to_whole_file_splits(listing_df: DataFrame) -> DataFrame:
    """Return one split per file, covering the entire file."""
    split_cols = {"start": F.lit(0), "stop": F.col("size_bytes"), "prefix": F.lit("")}
    return conform_to_schema(listing_df.withColumns(split_cols), FILE_SPLIT_SCHEMA)


def cut(listing_df: DataFrame, read_splits: SplitReader, split_bytes: int) -> DataFrame:
    """Divide each file into splits of roughly ``split_bytes``, aligned to record boundaries.

    Any malformed split invalidates its file, which is reduced to a single split with null content.
    """
    splits_df = materialize(
        _split_on_record_boundaries(listing_df, read_splits, split_bytes), "file-pieces"
    )
    content = F.col("content")
    num_columns = F.size(csv_text.fields(F.col("header")))
    flagged_df = (
        read_splits(splits_df)
        .withColumn("header", csv_text.first_record(content))
        .withColumn(
            "is_faulty", csv_text.is_malformed(csv_text.records(content, num_columns))
        )
    )
    return materialize(_invalidate_malformed_files(flagged_df), "checked-pieces")


def _split_on_record_boundaries(
    listing_df: DataFrame, read_splits: SplitReader, split_bytes: int
) -> DataFrame:
    """Split on line boundaries, then merge blocks whose boundary falls inside a quoted field.

    A block's initial quote state is unknown, so its final state is computed for both cases. If the
    two agree, the state is resolved; each subsequent block either preserves or toggles it.
    """
    content, start = F.col("content"), F.col("start")
    block_offsets = F.sequence(start, F.col("size_bytes") - 1, F.lit(split_bytes))
    blocks_df = to_whole_file_splits(listing_df).withColumn(
        "start", F.explode(block_offsets)
    )
    quote_states_df = read_splits(
        blocks_df.withColumn("stop", start + split_bytes)
    ).select(
        *FILE_SPLIT_SCHEMA.names,
        F.when(start == 0, csv_text.first_record(content)).alias("header"),
        *(
            csv_text.has_unclosed_quote(F.concat(state_prefix, content)).alias(col_name)
            for col_name, state_prefix in (
                ("from_outside", F.when(start == 0, "").otherwise("\n")),
                ("from_inside", F.lit('"\n')),
            )
        ),
    )

    file_window = Window.partitionBy(*FILE_KEY).orderBy("start")
    since_resolved_window = Window.partitionBy(*FILE_KEY, "times_settled").orderBy(
        "start"
    )
    is_resolved = F.col("from_outside") == F.col("from_inside")
    is_split_boundary = ~F.col("is_open") & (F.col("header") != "")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    header_line = F.concat(F.lit(csv_text.BYTE_ORDER_MARK), "header", F.lit("\r\n"))
    return (
        quote_states_df.withColumn("header", F.first("header").over(file_window))
        .withColumn("times_settled", F.count_if(is_resolved).over(file_window))
        .withColumn(
            "is_open", F.count_if("from_outside").over(since_resolved_window) % 2 == 1
        )
        .withColumn("piece", F.count_if(is_split_boundary).over(preceding_window))
        .groupBy(*FILE_LISTING_SCHEMA.names, "header", "piece")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            (F.max_by("is_open", "start") | F.bool_or(F.isnull("from_outside"))).alias(
                "is_faulty"
            ),
        )
        .withColumn("prefix", F.when(start == 0, "").otherwise(header_line))
        .transform(_invalidate_malformed_files)
    )


def _invalidate_malformed_files(pieces: DataFrame) -> DataFrame:
    is_valid = F.col("is_sound")
    file_window = Window.partitionBy(*FILE_KEY)
    flagged_df = pieces.withColumn(
        "is_sound", ~F.bool_or("is_faulty").over(file_window)
    )
    masked_cols = {
        "stop": F.when(is_valid, F.col("stop")).otherwise(0),
        "prefix": F.when(is_valid, F.col("prefix")),
    }
    return conform_to_schema(
        flagged_df.filter(is_valid | (F.col("start") == 0)).withColumns(masked_cols),
        FILE_SPLIT_SCHEMA,
    )
