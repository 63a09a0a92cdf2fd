"""Helpers for running vectorized code over a partition's texts in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rxmill.llm.columns import text_or_empty

PIECE_BYTES = 2 * 1024 * 1024
COUNTERS_PER_CHUNK = 4096
COUNTER_SCHEMA = "start long, counts array<long>"


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each exceeding ``PIECE_BYTES`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // PIECE_BYTES)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk. The texts must be non-null."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in pieces(texts)])

    return F.arrow_udf(apply, return_type)


def count_hash_buckets(
    documents: DataFrame,
    get_buckets: Callable[[pa.Array], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Count how often ``get_buckets`` returns each bucket index across all texts.

    Each task builds one array of partial counts. These are summed by bucket range on the executors,
    so only the fixed-size total is collected to the driver.
    """

    def to_record_batch(ranges: dict[int, np.ndarray]) -> pa.RecordBatch:
        starts = pa.array(list(ranges), pa.int64())
        counts = pa.array(list(ranges.values()), pa.list_(pa.int64()))
        return pa.record_batch({"start": starts, "counts": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in pieces(batch["text"]):
                counts += np.bincount(get_buckets(chunk), minlength=num_buckets)
        ranges = {
            start: counts[start : start + COUNTERS_PER_CHUNK]
            for start in range(0, num_buckets, COUNTERS_PER_CHUNK)
        }
        yield to_record_batch(
            {
                start: range_counts
                for start, range_counts in ranges.items()
                if range_counts.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, range_counts in zip(batch["start"].to_pylist(), batch["counts"]):
                sums[start] = sums.get(start, 0) + range_counts.values.to_numpy()
        yield to_record_batch(sums)

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, COUNTER_SCHEMA
    )
    merged_counts = (
        partial_counts.repartition("start")
        .mapInArrow(merge_counts, COUNTER_SCHEMA)
        .toArrow()
    )
    total = np.zeros(num_buckets, np.int64)
    for start, range_counts in zip(
        merged_counts["start"].to_pylist(), merged_counts["counts"]
    ):
        total[start : start + COUNTERS_PER_CHUNK] = range_counts.values.to_numpy()
    return total


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Collect values into one list per group. The values must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
