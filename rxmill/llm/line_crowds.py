"""Find near-duplicate lines in hot buckets: large groups of distinct lines that share a segment.

Joining on such skewed segments would produce a row for every pair of lines and every segment they
share, so the segment join only records bucket membership (the ``crowd`` column). This module
compares the members block by block with a semi join, which never materializes the pairs and stops
at a line's first match. Lines that are similar but not near duplicates still cost one comparison
per pair.

In column names, a "seeker" is a probe-side line that looks up a segment, and a "holder" is an
index-side line that is indexed under it.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.columns import bind_once
from rxmill.llm.edit_distance import is_within_edit_distance
from rxmill.sources.bulky import bloom_filter_join
from rxmill.sources.scratch import materialize_lookup, materialize

CHARACTER_BUCKETS = 32
BLOCK_KEYS = ["crowd", "seeker_block", "holder_block"]
BLOCKS_PER_CORE = 6


def get_hot_bucket_members(hot_segments: DataFrame) -> DataFrame:
    """Return the hot buckets (``crowds``) per ``id`` and side; ``holds`` marks the index side.

    ``crowded`` is an upper bound on the number of hot segments the line shares with any other line.
    A near duplicate of an indexed line matches at least ``needed`` of all that line's segments.
    """
    probe_entry = F.struct("id", F.lit(False).alias("holds"))
    index_entry = F.struct(F.col("earlier").alias("id"), F.lit(True).alias("holds"))
    members = (
        hot_segments.select(
            "crowd", "held", "needed", F.inline(F.array(probe_entry, index_entry))
        )
        .filter(F.isnotnull("id"))
        .groupBy("id", "holds")
        .agg(
            F.collect_set("crowd").alias("crowds"),
            F.sum("held").alias("crowded"),
            F.min("needed").alias("needed"),
        )
    )
    return materialize(members, "crowd-members")


def filter_pairs_outside_hot_buckets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep pairs that may share enough segments, hot ones included, but not via hot ones alone."""
    probe_df = members.filter("NOT holds").select("id", "crowds", "crowded")
    index_df = members.filter("holds").select("id", "crowds", "crowded")
    index_df = index_df.toDF("earlier", "earlier_crowds", "earlier_crowded")
    shares_bucket = F.arrays_overlap("crowds", "earlier_crowds")
    max_hot_overlap = F.when(
        shares_bucket, F.least("crowded", "earlier_crowded")
    ).otherwise(0)
    return (
        pairs.join(index_df, "earlier", "left")
        .join(probe_df, "id", "left")
        .filter(
            (max_hot_overlap < F.col("needed"))
            & (F.col("held") + max_hot_overlap >= F.col("needed"))
        )
        .select("id", "earlier")
    )


def find_near_duplicates_in_hot_buckets(
    members: DataFrame, lines: DataFrame, block_lines: int
) -> DataFrame:
    """Return ``id`` and ``place`` of probe lines that match an earlier indexed line in a hot bucket.

    Besides those columns, ``lines`` must have ``line``, ``length``, the maximum allowed ``edits``,
    and ``points`` with one byte per character. Each block keeps about ``block_lines`` indexed lines
    in memory. Two lines are compared only in the first bucket they share.
    """
    tasks = BLOCKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    assigned_df = bloom_filter_join(
        lines,
        _assign_buckets(members, block_lines, tasks),
        ["id"],
        "inner",
        "crowd-seats",
    )
    assigned_df = assigned_df.withColumn(
        "counts", _character_histogram(F.col("points"))
    ).drop("points")
    assigned_df = materialize(assigned_df, "crowded-lines").select(
        "*", F.inline("seats")
    )
    comparison_cols = [*BLOCK_KEYS, "before", "place", "length", "counts", "line"]

    def build_join_side(
        is_indexed: bool, hash_col: str, explode_col: str, extra_col: str
    ) -> DataFrame:
        earlier_assignments = F.filter(
            "seats", lambda x: (x.holds == is_indexed) & (x.crowd < F.col("crowd"))
        )
        return (
            assigned_df.filter(F.col("holds") == is_indexed)
            .withColumns(
                {
                    "before": earlier_assignments["crowd"],
                    hash_col: F.pmod(F.xxhash64("id"), f"{hash_col}s"),
                }
            )
            .withColumn(
                explode_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{explode_col}s") - 1)),
            )
            .select(*comparison_cols, extra_col)
            .repartition(tasks, *BLOCK_KEYS)
        )

    probe_df = build_join_side(False, "seeker_block", "holder_block", "id")
    index_df = build_join_side(True, "holder_block", "seeker_block", "edits")
    index_df = index_df.withColumnsRenamed(
        {name: f"partner_{name}" for name in comparison_cols}
    )

    max_edits = F.col("edits")
    length_diff = F.abs(F.col("length") - F.col("partner_length"))
    count_diffs = (
        F.abs(F.get("counts", i) - F.get("partner_counts", i))
        for i in range(CHARACTER_BUCKETS)
    )
    is_candidate = (length_diff <= max_edits) & (
        F.col("partner_place") < F.col("place")
    )
    is_candidate &= ~F.arrays_overlap("before", "partner_before")
    # Each edit changes at most two histogram counts, or one count and the length.
    is_candidate &= reduce(add, count_diffs, length_diff) <= 2 * max_edits
    is_match = F.when(
        is_candidate,
        is_within_edit_distance(F.col("line"), F.col("partner_line"), max_edits),
    )
    same_block = [F.col(name) == F.col(f"partner_{name}") for name in BLOCK_KEYS]
    matched_df = probe_df.join(
        index_df.hint("merge"), [*same_block, is_match], "left_semi"
    )
    return matched_df.select("id", "place")


def _assign_buckets(members: DataFrame, block_lines: int, tasks: int) -> DataFrame:
    """Return the bucket assignments (``seats``) of each ``id``: bucket, side and block counts.

    Only lines that could match on hot segments alone are assigned. A bucket's probe side is split
    into just enough blocks to give the bucket its share of the ``tasks``.
    """
    is_indexed = F.col("holds")
    assignments = (
        members.filter(~is_indexed | (F.col("crowded") >= F.col("needed")))
        .withColumn("crowd", F.explode("crowds"))
        .join(_merge_hot_buckets(members.filter(~is_indexed)), "crowd")
        .select("id", "holds", "crowded", "needed", F.col("merged").alias("crowd"))
        .distinct()
    )
    required_overlap = F.when(is_indexed, F.col("needed"))
    bucket_stats = assignments.groupBy("crowd").agg(
        F.min(required_overlap).alias("fewest"),
        F.ceil(F.count(required_overlap) / block_lines).alias("holder_blocks"),
        (F.count_if(~is_indexed) * F.sum(required_overlap).cast("double")).alias(
            "work"
        ),
    )
    bucket_stats = materialize_lookup(bucket_stats, "crowd-sizes")
    work_fraction = F.col("work") / (bucket_stats.agg(F.sum("work")).first()[0] or 1)
    num_probe_blocks = F.ceil(work_fraction * tasks / F.col("holder_blocks")).alias(
        "seeker_blocks"
    )
    assignment = F.struct("crowd", "holds", "holder_blocks", num_probe_blocks)
    return (
        assignments.join(bucket_stats, "crowd")
        .filter("crowded >= fewest")
        .groupBy("id")
        .agg(F.collect_list(assignment).alias("seats"))
    )


def _merge_hot_buckets(probe_df: DataFrame) -> DataFrame:
    """Merge each bucket into the first bucket of a majority of its probe lines, to reduce fan-out."""
    votes = probe_df.select(
        F.array_min("crowds").alias("first"), F.explode("crowds").alias("crowd")
    )
    majority_bucket = F.when(
        2 * F.max("count") > F.sum("count"), F.max_by("first", "count")
    )
    vote_counts = votes.groupBy("crowd", "first").count().groupBy("crowd")
    return materialize_lookup(
        vote_counts.agg(F.coalesce(majority_bucket, "crowd").alias("merged")),
        "merged-crowds",
    )


def _character_histogram(char_bytes: Column) -> Column:
    """Return a histogram of the byte values modulo ``CHARACTER_BUCKETS``."""
    latin1_chars = "".join(map(chr, range(256)))
    bin_labels = "".join(chr(ord("A") + i) for i in range(CHARACTER_BUCKETS))

    def count_bins(text: Column) -> Column:
        size = F.octet_length(text)
        return F.array(
            *(
                size - F.octet_length(F.replace(text, F.lit(label)))
                for label in bin_labels
            )
        )

    replacements = bin_labels * (len(latin1_chars) // CHARACTER_BUCKETS)
    return bind_once(
        F.translate(F.decode(char_bytes, "ISO-8859-1"), latin1_chars, replacements),
        count_bins,
    )
