"""Split a corpus into contiguous shards of nearly equal byte size using global prefix sums.

Rows are ordered by text hash, which randomizes them for training and makes identical texts
adjacent, and are then range-partitioned. A row's byte offset is the total of all preceding
partitions plus a running sum within its own, so no task needs more than one partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxmill.llm.columns import unique_column_name, text_or_empty
from rxmill.sources.scratch import materialize_lookup, materialize

RECORD_HEADER_BYTES = 8
PARTITION_BYTES = 16 * 1024 * 1024


def assign_shards(
    documents: DataFrame, shards: int, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based), ``slot`` (0-based within its shard) and ``shard_offset``.

    ``size`` is the UTF-8 byte length of the text (zero if null) plus an 8-byte header, and
    ``shard_offset`` is the total size of the rows in preceding slots. A row is assigned to the
    shard containing its byte midpoint, so each shard differs from an even split by at most the
    largest row's size. Shards may be empty if a text exceeds the target shard size or if there are
    fewer rows than shards.

    Identical texts stay in one shard unless their combined size exceeds the largest row's, which
    would unbalance the shards. They are ordered by ``doc_id``, and duplicate rows each get their
    own slot. Duplicates totalling more than ``partition_bytes`` are salted across several tasks,
    even if their ids are equal or null.

    Empty input produces empty output. Existing columns with the same names are overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    name = unique_column_name(documents, "place")
    placement = F.col(name)
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES
    text_hash = F.xxhash64(text_or_empty()).alias("group")
    salt = F.xxhash64("doc_id").alias("salt")
    rows = documents.withColumn(
        name, F.struct(text_hash, "doc_id", size.alias("size"), salt)
    )

    sizes = materialize(rows.select(name), "row-sizes")
    size_stats = sizes.agg(F.sum(placement["size"]), F.max(placement["size"])).first()
    total_bytes, max_row_bytes = (value or 1 for value in size_stats)
    skewed_groups = _find_skewed_groups(sizes.select(f"{name}.*"), partition_bytes)
    if _has_oversized_duplicates(
        sizes.select(f"{name}.*"), skewed_groups, partition_bytes
    ):
        # Duplicate rows differ only by position, which is nondeterministic until materialized.
        salted_placement = placement.withField(
            "salt", F.xxhash64(F.monotonically_increasing_id())
        )
        rows = materialize(rows.withColumn(name, salted_placement), "numbered-rows")
        sizes = rows.select(name)
    hash_bits = max(1, (total_bytes // partition_bytes).bit_length())
    sizes, rows = (
        _assign_partitions(df, name, skewed_groups, hash_bits) for df in (sizes, rows)
    )

    partition_offsets = _earlier_totals(sizes.select(f"{name}.*"), "partition")
    sizes, rows = (
        _with_global_offsets(df, name, partition_offsets, max_row_bytes)
        for df in (sizes, rows)
    )
    shard = F.expr(
        f"CAST({name}.middle AS DECIMAL(20)) * {shards} DIV {total_bytes}"
    ).cast("int")
    sizes, rows = (
        df.withColumn(name, placement.withField("shard", shard)) for df in (sizes, rows)
    )

    rows = _join_into_struct(
        rows, name, _earlier_totals(sizes.select(f"{name}.*"), "shard"), "shard"
    )
    return rows.withColumns(
        {
            "size": placement["size"],
            "shard": placement["shard"],
            "slot": placement["index"] - placement["earlier_rows"],
            "shard_offset": placement["offset"] - placement["earlier_bytes"],
        }
    ).drop(name)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _find_skewed_groups(sizes: DataFrame, partition_bytes: int) -> DataFrame:
    """Return the groups of identical texts that need multiple partitions, and how many each needs."""
    num_partitions = F.ceil(F.sum("size") / partition_bytes).alias("pieces")
    return materialize_lookup(
        sizes.groupBy("group").agg(num_partitions).filter("pieces > 1"), "heavy-groups"
    )


def _has_oversized_duplicates(
    sizes: DataFrame, skewed_groups: DataFrame, partition_bytes: int
) -> bool:
    """Return whether any duplicate rows (same id and text) together exceed ``partition_bytes``."""
    grouped = sizes.join(skewed_groups, "group", "semi").groupBy("group", "doc_id")
    is_oversized = (F.count("*") > 1) & (F.sum("size") > partition_bytes)
    return (
        not grouped.agg(is_oversized.alias("overfills")).filter("overfills").isEmpty()
    )


def _assign_partitions(
    rows: DataFrame, name: str, skewed_groups: DataFrame, hash_bits: int
) -> DataFrame:
    """Partition rows by hash range. Skewed groups get salted partitions sorted after their range."""
    placement = F.col(name)
    is_skewed = placement["pieces"].isNotNull()
    partition = F.struct(
        F.shiftright(placement["group"], 64 - hash_bits).alias("hashes"),
        is_skewed.alias("is_heavy"),
        F.when(is_skewed, placement["group"]).otherwise(0).alias("group"),
        F.coalesce(F.pmod(placement["salt"], placement["pieces"]), F.lit(0)).alias(
            "piece"
        ),
    )
    rows = _join_into_struct(rows, name, skewed_groups, "group")
    return rows.withColumn(name, placement.withField("partition", partition))


def _earlier_totals(sizes: DataFrame, key: str) -> DataFrame:
    """Return the exclusive prefix sums of row and byte counts for each partition or shard."""
    totals = sizes.groupBy(key).agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    running_window = Window.orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = [
        _exclusive_cumsum(F.col(unit), running_window).alias(f"earlier_{unit}")
        for unit in ("rows", "bytes")
    ]
    return materialize_lookup(totals.select(key, *prefix_sums), f"{key}-totals")


def _with_global_offsets(
    rows: DataFrame, name: str, partition_offsets: DataFrame, max_row_bytes: int
) -> DataFrame:
    """Add each row's global index and byte offset, and the midpoint that determines its shard."""
    placement = F.col(name)
    size = placement["size"]
    base_offset = placement["earlier_bytes"]
    partition_window = Window.partitionBy(placement["partition"])
    group_window = partition_window.orderBy(placement["group"])
    row_window = partition_window.orderBy(placement["group"], placement["doc_id"], size)
    row_window = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    offset = base_offset + _exclusive_cumsum(size, row_window)
    group_size = F.sum(size).over(
        group_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    group_offset = base_offset + F.sum(size).over(group_window) - group_size
    group_midpoint = F.when(
        group_size <= max_row_bytes, group_offset + F.shiftright(group_size, 1)
    )
    global_placement = F.struct(
        size.alias("size"),
        (placement["earlier_rows"] + _exclusive_cumsum(F.lit(1), row_window)).alias(
            "index"
        ),
        offset.alias("offset"),
        group_midpoint.otherwise(offset + F.shiftright(size, 1)).alias("middle"),
    )
    return _join_into_struct(rows, name, partition_offsets, "partition").withColumn(
        name, global_placement
    )


def _exclusive_cumsum(value: Column, running_window: WindowSpec) -> Column:
    return F.sum(value).over(running_window) - value


def _join_into_struct(
    rows: DataFrame, name: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Left-join ``lookup`` on field ``key`` of struct ``name`` and add its columns to the struct."""
    match_col = unique_column_name(rows, "match")
    packed_lookup = lookup.select(F.struct("*").alias(match_col))
    placement = F.col(name)
    joined = rows.join(packed_lookup, placement[key] == F.col(match_col)[key], "left")
    for column in lookup.drop(key).columns:
        placement = placement.withField(column, F.col(match_col)[column])
    return joined.withColumn(name, placement).drop(match_col)
