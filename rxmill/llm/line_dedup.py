"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

This is a partition-based edit similarity join (Li et al., "Pass-Join", 2011) in built-in Spark
functions. A line with an edit budget of t is split into n > t segments, so any line within t edits
contains n - t of them unchanged, at nearly the same offsets. Segments are indexed, every line
probes the index with its substrings, and a banded edit distance verifies the candidate pairs.

All long lines use the same segment width, so a line needs about one probe per character regardless
of its edit budget. That is too many rows to shuffle. Instead, lines are sliced and the slices are
partitioned into tiles by line length and offset; each tile's task generates and joins its own
segments and probes. A segment probed by many lines forms a hot bucket (the ``crowd`` column), which
is not joined to every probe; ``line_crowds`` compares those lines.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.evaluation import constant, with_optimizer_barrier
from rxmill.llm import line_crowds
from rxmill.llm.columns import (
    bind_once,
    text_digest,
    document_key,
    unique_column_name,
    text_or_empty,
)
from rxmill.llm.edit_distance import is_within_edit_distance
from rxmill.sources.bulky import bloom_filter_join
from rxmill.sources.scratch import materialize_lookup, materialize, short_lived_shuffles

CHARS_PER_EDIT = 16
BUCKET_LINES = 1024
CLASS_RATIO = 1.2
WIDEST_AT_EDITS = 7

# Length classes are processed in several passes, so that not all slices are on disk at once.
PASS_CHARS = 80_000_000
MOST_PASSES = 3

# A segment can shift by 1/16 of its line, so smaller blocks would mostly hold the same segments.
FEWEST_TILES = 64
MOST_BLOCKS = 16

# Each tile's Bloom filter is held in memory. Overfilling it adds false positives but loses no match.
# A cell has one word that rejects most probes, plus counter words that track how often a bit is set.
SEGMENTS_PER_CELL = 12
MOST_FILTER_CELLS = 2**19
COUNTING_WORDS = 3
COUNTING_BITS = 56

# A hash join cannot spill its hash table, so larger tiles use a sort-merge join.
MOST_HASHED_SEGMENTS = 2**21

GENERATED_CODE_SETTING = "spark.sql.codegen.wholeStage"

# Matches every byte of a multi-byte UTF-8 sequence except the last.
LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"

LONG_PIECE_SEGMENTS = 64

# A segment probed by more than this many lines in one tile is a hot bucket.
MOST_SEEKERS = 32


class _EditBudget(NamedTuple):
    """Derives a line's maximum edit distance and segment width from its length."""

    max_edits: int | None
    chars_per_edit: int

    def edits(self, length: Column) -> Column:
        edits = F.floor(length / self.chars_per_edit).cast("int")
        return (
            edits if self.max_edits is None else F.least(edits, F.lit(self.max_edits))
        )

    def width(self, edits: Column) -> Column:
        """Return a width that fits at least ``edits + 1`` segments (8 per 7 edits in long lines)."""
        capped_edits = F.least(edits, F.lit(WIDEST_AT_EDITS))
        return F.floor(capped_edits * self.chars_per_edit / (capped_edits + 1)).cast(
            "int"
        )

    def of_partners(self, length: Column) -> tuple[Column, Column]:
        """Return the min and max edit budget of any line that a line of this length can match."""
        max_length_diff = F.floor(length / (self.chars_per_edit - 1))
        return F.greatest(self.edits(length - max_length_diff), F.lit(1)), self.edits(
            length + max_length_diff
        )


class _Tile(NamedTuple):
    """A join partition: one of ``blocks`` equal offset ranges of the lines in a length class.

    ``segments`` is an upper bound on the number of segments it indexes.
    """

    size_class: int
    block: int
    blocks: int
    characters: int
    segments: int = 0


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int | None = None,
    chars_per_edit: int = CHARS_PER_EDIT,
    bucket_lines: int = BUCKET_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines``, ``n_exact_lines``, ``n_near_lines``.

    A line is removed if it equals, or is within the edit budget of, any earlier line, whether or
    not that line is kept. The budget is one edit per ``chars_per_edit`` code points of the earlier
    line, capped at ``max_edits`` if given, so short lines are only removed as exact duplicates.
    Lines are ordered by ``doc_id`` (nulls last), then by a hash of the text, then by line number.
    The added columns hold the original line count and the exact and near duplicates removed.

    Lines are split on line feeds and may have any length. Blank lines are always kept, and a null
    text stays null and has zero lines. Rows with the same id and text are treated as one document
    and get the same result. Lines in a hot bucket are compared about ``bucket_lines`` at a time.

    Empty input gives empty output. The added columns overwrite existing columns of the same name.
    """
    if chars_per_edit < max(2, 2 * (max_edits or 0)):
        raise ValueError(
            "chars_per_edit must be at least 2, and at least twice max_edits"
        )
    budget = _EditBudget(max_edits, chars_per_edit)
    with short_lived_shuffles(documents.sparkSession):
        lines = materialize(_explode_lines(documents, budget), "lines")
        copies = materialize(_find_exact_duplicates(lines), "copied-lines")
        near_dups = _find_near_duplicates(
            lines, copies.select("id"), budget, bucket_lines
        )

    exact_dups = copies.filter("elsewhere").select("place")
    duplicates = exact_dups.withColumn("exact", F.lit(True)).union(
        near_dups.withColumn("exact", F.lit(False))
    )
    return _drop_lines(documents, duplicates)


def _explode_lines(documents: DataFrame, budget: _EditBudget) -> DataFrame:
    """Return one row per non-blank line. ``place`` is the sort key; ``id`` is only a unique key."""
    keyed = documents.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    lines = keyed.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "number")
    is_non_blank = F.ltrim("line", F.lit(" \t\v\f\r")) != ""
    line_bytes = F.col("line").cast("binary")
    affix_width = 2 * budget.chars_per_edit
    length_bucket = F.floor(F.log2("length"))
    return (
        lines.filter(is_non_blank)
        .withColumn("length", F.length("line"))
        .select(
            *(
                "line",
                "length",
                sort_key.alias("place"),
                text_digest(F.col("line")).alias("line_id"),
            ),
            F.xxhash64(length_bucket, F.substring(line_bytes, 1, affix_width)).alias(
                "head"
            ),
            F.xxhash64(
                length_bucket, F.substring(line_bytes, -affix_width, affix_width)
            ).alias("tail"),
            F.monotonically_increasing_id().alias("id"),
        )
    )


def _find_duplicates_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return all but the first row per key, with that first row's place and id in ``first``."""
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    matching_rows = materialize(
        rows.join(materialize_lookup(duplicate_keys, "shared-keys"), key, "semi"),
        "sharing-lines",
    )
    first_rows = matching_rows.groupBy(key).agg(
        F.min(F.struct("place", "id")).alias("first")
    )
    return matching_rows.join(
        materialize_lookup(first_rows, "first-lines"), key
    ).filter("id != first.id")


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each line.

    ``elsewhere`` is false only where a duplicate input row repeats the first occurrence itself.
    """
    duplicates = _find_duplicates_by_key(
        lines.select("line_id", "id", "place"), "line_id"
    )
    return duplicates.select(
        "id", "place", F.expr("place != first.place").alias("elsewhere")
    )


def _find_near_duplicates(
    lines: DataFrame, copies: DataFrame, budget: _EditBudget, bucket_lines: int
) -> DataFrame:
    """Return the ``place`` of each line within the edit budget of an earlier line.

    Exact duplicates (``copies``) are excluded. Most near duplicates are resolved by a cheap prefix
    or suffix match and marked ``settled``. All remaining lines probe the full index.
    """
    distinct_lines = lines.drop("line").join(
        materialize_lookup(copies, "copy-ids"), "id", "anti"
    )
    affix_pairs = materialize(
        _pair_by_prefix_or_suffix(distinct_lines), "obvious-pairs"
    )
    affix_dups = materialize(
        _verify_candidate_pairs(affix_pairs, lines, budget), "obvious-lines"
    )
    flags = affix_dups.select("id", F.lit(True).alias("settled"))
    flags = flags.unionByName(
        copies.withColumn("copied", F.lit(True)), allowMissingColumns=True
    )
    line_texts = lines.select("id", "place.doc_id", "length", "line")
    line_texts = bloom_filter_join(
        line_texts, flags, ["id"], "left", "settled-lines"
    ).filter(F.isnull("copied"))

    length_counts = materialize(
        distinct_lines.groupBy("length").count(), "line-lengths"
    )
    tiles = _plan_tiles(length_counts, budget)
    if not tiles:
        return affix_dups.select("place")
    passes = _plan_passes(tiles)
    layout = _build_segment_layout(length_counts, tiles, budget)
    segment_count = F.sum((F.col("last") - F.col("first") + 1) * F.col("count")).alias(
        "held"
    )
    segments_by_tile = dict(layout.groupBy("tile").agg(segment_count).collect())
    tiles = [
        tile._replace(segments=segments_by_tile.get(i) or 0)
        for i, tile in enumerate(tiles)
    ]

    def run_pass(size_classes: set[int]) -> DataFrame:
        pass_tiles = [tile for tile in tiles if tile.size_class in size_classes]
        slices = _slice_lines_by_tile(
            line_texts, _build_segment_layout(length_counts, pass_tiles, budget)
        )
        slices = _add_optimizer_barrier(slices.repartitionById(len(pass_tiles), "tile"))
        probes = _mark_hot_buckets(
            _prefilter_probes(slices, pass_tiles), min(bucket_lines, MOST_SEEKERS)
        )
        segment_matches = _join_probes_to_index(
            probes, _build_segment_index(slices), pass_tiles, budget
        )
        return materialize(
            _count_shared_segments(segment_matches, budget), "line-pairs"
        )

    matches = reduce(DataFrame.union, map(run_pass, passes))
    pairs = matches.filter(F.isnull("crowd"))
    hot_matches = matches.filter(F.isnotnull("crowd"))
    if hot_matches.isEmpty():
        pairs = pairs.filter("held >= needed").select("id", "earlier")
        hot_bucket_dups = affix_dups.limit(0)
    else:
        members = line_crowds.get_hot_bucket_members(hot_matches)
        pairs = line_crowds.filter_pairs_outside_hot_buckets(pairs, members)
        edits = budget.edits(F.col("length")).alias("edits")
        char_bytes = _to_single_byte_chars(F.col("line"), F.col("length")).alias(
            "points"
        )
        encoded_lines = lines.select("id", "place", "line", "length", edits, char_bytes)
        hot_bucket_dups = line_crowds.find_near_duplicates_in_hot_buckets(
            members, encoded_lines, bucket_lines
        )
    unverified_pairs = materialize(
        pairs.join(affix_pairs, ["id", "earlier"], "anti"), "pairs"
    )
    near_dups = materialize(
        _verify_candidate_pairs(unverified_pairs, lines, budget).union(hot_bucket_dups),
        "near-lines",
    )
    return affix_dups.union(near_dups).select("place")


def _pair_by_prefix_or_suffix(lines: DataFrame) -> DataFrame:
    """Pair each line's ``id`` with that of the earliest line with the same prefix or suffix hash."""
    affixes = lines.select(
        "id", "place", F.explode(F.array("head", "tail")).alias("end")
    )
    return (
        _find_duplicates_by_key(affixes, "end")
        .select("id", F.col("first.id").alias("earlier"))
        .distinct()
    )


def _length_class(length: Column) -> Column:
    """Bucket lengths on a log scale, so that classes widen as the edit budget grows."""
    return F.floor(F.log1p(length) / math.log(CLASS_RATIO)).cast("int")


def _plan_tiles(length_counts: DataFrame, budget: _EditBudget) -> list[_Tile]:
    """Plan tiles of roughly equal size, starting with the length class with the most characters."""
    length = F.col("length")
    probe_lengths = length_counts.filter(budget.of_partners(length)[1] > 0)
    chars_by_class = dict(
        probe_lengths.groupBy(_length_class(length))
        .agg(F.sum(length * F.col("count")))
        .collect()
    )
    parallelism = length_counts.sparkSession.sparkContext.defaultParallelism
    target_tiles = max(FEWEST_TILES, 2 * MOST_PASSES * parallelism)
    tiles = []
    for size_class, class_chars in sorted(
        chars_by_class.items(), key=lambda item: -item[1]
    ):
        max_blocks = min(CLASS_RATIO**size_class / budget.chars_per_edit, MOST_BLOCKS)
        blocks = math.ceil(
            min(target_tiles * class_chars / sum(chars_by_class.values()), max_blocks)
        )
        tiles += [
            _Tile(size_class, i, blocks, math.ceil(class_chars / blocks))
            for i in range(blocks)
        ]
    return tiles


def _plan_passes(tiles: list[_Tile]) -> list[set[int]]:
    """Group adjacent length classes into balanced passes, so that few lines span two passes."""
    total_chars = sum(tile.characters for tile in tiles)
    cumulative_chars = 0
    passes = {}
    num_passes = min(math.ceil(total_chars / PASS_CHARS), MOST_PASSES)
    for size_class in sorted({tile.size_class for tile in tiles}):
        class_chars = sum(
            tile.characters for tile in tiles if tile.size_class == size_class
        )
        passes.setdefault(
            (cumulative_chars + class_chars // 2) * num_passes // total_chars, set()
        ).add(size_class)
        cumulative_chars += class_chars
    return list(passes.values())


def _build_segment_layout(
    length_counts: DataFrame, tiles: list[_Tile], budget: _EditBudget
) -> DataFrame:
    """Build a lookup table of the segment and probe ranges for each line length and tile.

    A line is indexed in every length class that its near duplicates can fall in. Segments ``first``
    to ``last`` are those that can start in the tile's block of such a duplicate, since the text on
    either side of a segment grows or shrinks by at most one character per ``width``. A line probes
    only its own class, with substrings of all ``widths`` from ``first_start`` to ``last_start``.
    """
    tiles_by_class = [[] for _ in range(max(tile.size_class for tile in tiles) + 1)]
    for tile_id, tile in enumerate(tiles):
        tiles_by_class[tile.size_class].append({"tile": tile_id, **tile._asdict()})
    tile_schema = "tile: int, block: int, blocks: int"
    class_tiles = F.get(
        constant(tiles_by_class, f"array<array<struct<{tile_schema}>>>"), "size_class"
    )

    length = F.col("length").cast("long")
    edits, width, block, blocks = (
        F.col(name) for name in ("edits", "width", "block", "blocks")
    )

    def segment_at(boundary: Column, width_delta: int) -> Column:
        before = boundary * (width + width_delta)
        after = (blocks - boundary) * (width - width_delta)
        return length * before / ((before + after) * width)

    first = F.ceil(segment_at(block, -1))
    last = F.least(F.floor(segment_at(block + 1, 1)), F.floor(length / width) - 1)
    min_edits, max_edits = (
        F.least(bound, F.lit(WIDEST_AT_EDITS)) for bound in budget.of_partners(length)
    )
    widths = F.array_distinct(
        F.transform(F.sequence(min_edits, max_edits), budget.width)
    )
    is_indexed = (edits > 0) & (first <= last)
    is_probing = (max_edits > 0) & (_length_class(length) == F.col("size_class"))
    size_classes = F.sequence(
        _length_class(length - edits), _length_class(length + edits)
    )
    layout = (
        length_counts.withColumn("edits", budget.edits(length))
        .withColumn("width", F.greatest(budget.width(edits), F.lit(1)))
        .withColumn("size_class", F.explode(size_classes))
        .select("*", F.inline(class_tiles))
        .select(
            *("length", "count", "width", "tile"),
            F.when(is_indexed, first).cast("int").alias("first"),
            F.when(is_indexed, last).cast("int").alias("last"),
            F.when(is_probing, F.ceil(length * block / blocks))
            .cast("int")
            .alias("first_start"),
            (F.ceil(length * (block + 1) / blocks) - 1).cast("int").alias("last_start"),
            F.when(is_probing, widths).alias("widths"),
        )
    )
    return materialize_lookup(layout, "tile-layout")


def _slice_lines_by_tile(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Extract the slice (``piece``) of each line that a tile needs, starting at offset ``begin``.

    Lines already marked ``settled`` are still indexed but do not probe.
    """
    is_unresolved = F.isnull("settled")
    probe_ranges = with_optimizer_barrier(
        *(
            F.when(is_unresolved, F.col(name)).alias(name)
            for name in ("first_start", "last_start", "widths")
        )
    )
    width, begin = F.col("width"), F.col("begin")
    end = F.greatest(
        (F.col("last") + 1) * width, F.col("last_start") + F.array_max("widths")
    )
    char_bytes = _to_single_byte_chars(F.col("line"), F.col("length")).alias("points")
    return (
        lines.join(layout, "length", "semi")
        .select("id", "doc_id", "length", "settled", with_optimizer_barrier(char_bytes))
        .join(layout, "length")
        .select(
            "tile",
            "id",
            "doc_id",
            "length",
            "width",
            "first",
            "last",
            "points",
            probe_ranges,
        )
        .withColumn("begin", F.least(F.col("first") * width, "first_start"))
        .filter(begin.isNotNull())
        .withColumn("piece", F.substring("points", begin + 1, end - begin))
        .drop("points")
    )


def _to_single_byte_chars(line: Column, length: Column) -> Column:
    """Keep only the last UTF-8 byte of each code point, so that substring access needs no scan.

    Equal substrings stay equal. The few collisions this adds only cost an extra verification.
    """
    line_bytes = line.cast("binary")
    last_bytes = F.regexp_replace(F.decode(line_bytes, "ISO-8859-1"), LEADING_BYTES, "")
    return F.when(F.octet_length(line) == length, line_bytes).otherwise(
        F.encode(last_bytes, "ISO-8859-1")
    )


def _add_optimizer_barrier(slices: DataFrame) -> DataFrame:
    """Block predicate pushdown and column pruning, so the index and probes reuse one shuffle.

    Spark copies a value out of its row at first use. The filter forces that copy to happen here
    rather than once per probe.
    """
    with_barrier = slices.select(
        "tile", with_optimizer_barrier(*map(F.col, slices.drop("tile").columns))
    )
    return with_barrier.filter(F.length("piece") > 0)


def _segment_hash(start: Column) -> Column:
    return F.xxhash64(F.substring("piece", start - F.col("begin") + 1, F.col("width")))


def _build_segment_index(slices: DataFrame) -> DataFrame:
    """Return one row per segment of each slice.

    In long slices, equal segments are collapsed into one row spanning ``low`` to ``high``.
    """
    first, last, low, signature = (
        F.col(name) for name in ("first", "last", "low", "signature")
    )
    segments = F.sequence(first, last)

    def hash_segment(segment: Column) -> Column:
        return _segment_hash(segment * F.col("width"))

    signatures = F.when(
        last - first >= LONG_PIECE_SEGMENTS, F.transform(segments, hash_segment)
    )
    first_occurrence = first - 1 + F.array_position("signatures", signature)
    last_occurrence = last + 1 - F.array_position(F.reverse("signatures"), signature)
    renames = {"id": "earlier", "doc_id": "earlier_doc", "length": "size"}
    line_cols = (F.col(name).alias(new_name) for name, new_name in renames.items())
    return (
        slices.withColumn("signatures", signatures)
        .withColumn("low", F.explode(segments))
        .withColumn("signature", hash_segment(low))
        .filter(F.isnull("signatures") | (low == first_occurrence))
        .select(
            "tile",
            "signature",
            *line_cols,
            low,
            F.coalesce(last_occurrence, low).alias("high"),
        )
    )


def _generate_probes(slices: DataFrame) -> DataFrame:
    """Hash every substring that could match an indexed segment. Segment i shifts by at most i."""
    start = F.col("start")
    width = F.col("width")
    first = F.col("first_start")
    last = F.least("last_start", F.col("length") - width)
    segment = F.floor(start / width)
    within_max_shift = (start % width <= segment) | (
        width - start % width <= segment + 1
    )
    # The partition id makes the hash nondeterministic to the optimizer, which would otherwise
    # inline it into later filters and recompute it for every reference.
    signature = _segment_hash(start) + 0 * F.spark_partition_id()
    return (
        slices.withColumnRenamed("width", "own_width")
        .withColumn("width", F.explode("widths"))
        .withColumn("all_from", F.shiftright(width.cast("long") * width, 1))
        .withColumn("start", F.explode(F.when(first <= last, F.sequence(first, last))))
        .filter((start >= F.col("all_from")) | within_max_shift)
        .withColumn("signature", signature)
    )


def _bloom_filter_position(
    signature: Column, size: Column
) -> tuple[Column, Column, list[Column]]:
    """Map a signature to one of ``size`` cells, a three-bit mask, and one bit per counter word."""

    def extract_bits(shift: int, num_bits: int) -> Column:
        return F.shiftright(signature, shift).bitwiseAND(2**num_bits - 1)

    def scale_to_range(shift: int, num_bits: int, range_size: Column | int) -> Column:
        return F.shiftright(extract_bits(shift, num_bits) * range_size, num_bits).cast(
            "int"
        )

    def bit_mask(position: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))

    word_mask = (
        bit_mask(extract_bits(22, 6))
        .bitwiseOR(bit_mask(extract_bits(28, 6)))
        .bitwiseOR(bit_mask(extract_bits(34, 6)))
    )
    counter_masks = [
        bit_mask(scale_to_range(40 + 8 * i, 8, COUNTING_BITS))
        for i in range(COUNTING_WORDS)
    ]
    return scale_to_range(0, 22, size), word_mask, counter_masks


def _aggregate_bit_masks(mask: Column) -> tuple[Column, Column]:
    """Aggregate single-bit masks into the bits set at least once and those possibly set again.

    The second mask is the sum minus the first, unless a bit is set three or more times. In that
    case the two popcounts total less than the row count, and every set bit is treated as repeated.
    """
    set_bits = F.bit_or(mask)
    repeated_bits = F.try_sum(mask) - set_bits
    is_exact = F.bit_count(set_bits) + F.bit_count(repeated_bits) == F.count("*")
    return set_bits, F.when(is_exact, repeated_bits).otherwise(set_bits)


def _build_bloom_filters(slices: DataFrame, tiles: list[_Tile]) -> DataFrame:
    """Build a Bloom filter of each tile's segments, as arrays of ``words`` and ``counters``."""
    cell_counts = [
        min(tile.segments // SEGMENTS_PER_CELL + 1, MOST_FILTER_CELLS) for tile in tiles
    ]
    num_cells = F.get(constant(cell_counts, "array<int>"), "tile")
    cell_index, word_mask, counter_masks = _bloom_filter_position(
        F.col("signature"), num_cells
    )
    counters = [word for mask in counter_masks for word in _aggregate_bit_masks(mask)]

    def make_empty_cell(index: Column) -> Column:
        zero = F.lit(0).cast("long")
        zeros = F.array_repeat(zero, len(counters))
        return F.struct(
            index.alias("number"), zero.alias("word"), zeros.alias("counters")
        )

    filled_cells = F.collect_list(F.struct("number", "word", "counters"))
    empty_indices = F.array_except(
        F.sequence(F.lit(0), num_cells - 1), F.collect_list("number")
    )
    return (
        slices.withColumn("segment", F.explode(F.sequence("first", "last")))
        .select(
            "tile", _segment_hash(F.col("segment") * F.col("width")).alias("signature")
        )
        .groupBy("tile", cell_index.alias("number"))
        .agg(F.bit_or(word_mask).alias("word"), F.array(*counters).alias("counters"))
        .sortWithinPartitions("number")
        .groupBy("tile")
        .agg(
            F.sort_array(
                F.concat(filled_cells, F.transform(empty_indices, make_empty_cell))
            ).alias("cells")
        )
        .select("tile", "cells.word", F.flatten("cells.counters"))
        .toDF("filtered_tile", "words", "counters")
    )


def _prefilter_probes(slices: DataFrame, tiles: list[_Tile]) -> DataFrame:
    """Generate probes and drop most non-matching ones with a Bloom filter built in each tile's task.

    Most self-matches are dropped too: a probe that is itself an indexed segment passes only if the
    filter has seen that segment at least twice.

    Whole-stage codegen passes the filter by reference, so it is joined to the slices and rejected
    probes never become rows. Without codegen every row would carry a copy of the filter, so it is
    semi-joined to the probes instead.
    """
    bloom_filters = _build_bloom_filters(slices, tiles).hint("shuffle_hash")
    start, width = F.col("start"), F.col("width")
    in_indexed_range = start.between(F.col("first") * width, F.col("last") * width)
    self_match = F.when(
        (start % width == 0) & (width == F.col("own_width")) & in_indexed_range, 1
    ).otherwise(0)
    cell_index, word_mask, counter_masks = _bloom_filter_position(
        F.col("signature"), F.size("words")
    )
    might_match = word_mask.bitwiseAND(F.bitwise_not(F.get("words", cell_index))) == 0
    for i, mask in enumerate(counter_masks):
        might_match &= (
            mask.bitwiseAND(
                F.get("counters", 2 * (cell_index * COUNTING_WORDS + i) + self_match)
            )
            != 0
        )
    same_tile = F.col("tile") == F.col("filtered_tile")
    if slices.sparkSession.conf.get(GENERATED_CODE_SETTING).lower() == "true":
        probes = _generate_probes(slices.join(bloom_filters, same_tile)).filter(
            might_match
        )
    else:
        probes = _generate_probes(slices).join(
            bloom_filters, same_tile & might_match, "semi"
        )
    return probes.select("tile", "signature", "id", "doc_id", "length", "start")


def _mark_hot_buckets(probes: DataFrame, max_bucket_size: int) -> DataFrame:
    """Aggregate each line's repeated probes and label the hot buckets.

    A probe occurs ``times`` times in its line, from ``start`` to ``last_start``. If more than
    ``max_bucket_size`` lines share it, the smallest line id becomes the bucket id, ``crowd``. Only
    that line keeps the signature, so no segment is joined to more than ``max_bucket_size`` rows.
    """
    bucket_window = Window.partitionBy("signature", "tile")
    hot_bucket_id = F.when(
        F.count("*").over(bucket_window) > max_bucket_size,
        F.min("id").over(bucket_window),
    )
    keeps_signature = F.isnull("crowd") | (F.col("crowd") == F.col("id"))
    start_bounds = F.min("start").alias("start"), F.max("start").alias("last_start")
    return (
        probes.groupBy("tile", "signature", "id", "doc_id", "length")
        .agg(*start_bounds, F.count("*").alias("times"))
        .withColumn("crowd", hot_bucket_id)
        .withColumn("signature", F.when(keeps_signature, F.col("signature")))
    )


def _join_probes_to_index(
    probes: DataFrame, index: DataFrame, tiles: list[_Tile], budget: _EditBudget
) -> DataFrame:
    """Join probes to equal segments within their shift range, including a few hash collisions.

    The representative line of a hot bucket joins to every equal segment in its tile. The bucket's
    other lines are kept with null index columns.
    """
    if max(tile.segments for tile in tiles) > MOST_HASHED_SEGMENTS:
        join_keys, join_hint = ["signature", "tile"], "merge"
    else:
        # A 32-bit signature lets the join key fit in one long, for which Spark has a leaner hash table.
        short_signature = F.shiftright("signature", 32).cast("int")
        probes, index = (
            df.withColumn("signature", short_signature) for df in (probes, index)
        )
        join_keys, join_hint = ["tile", "signature"], "shuffle_hash"
    index = index.withColumnsRenamed(
        {name: f"indexed_{name}" for name in join_keys}
    ).hint(join_hint)
    key_conditions = [F.col(name) == F.col(f"indexed_{name}") for name in join_keys]
    is_hot = F.isnotnull("crowd")
    joined = probes.join(
        index, [*key_conditions, is_hot | _is_within_shift_range(budget)], "left"
    )
    return joined.filter(is_hot | F.isnotnull("earlier"))


def _is_within_shift_range(budget: _EditBudget) -> Column:
    """Check whether a near duplicate of ``earlier`` could have the segment at the probe's offset.

    Within t edits, there are n - t unchanged segments that have no more edits than segments on
    either side. Lines with the same ``doc_id`` are paired in both directions; verification then
    orders them by ``place``.
    """
    edits = budget.edits(F.col("size"))
    low = F.col("low")
    high = F.col("high")
    width = budget.width(edits)
    num_segments = F.floor(F.col("size") / width)
    length_diff = F.col("length") - F.col("size")
    min_start = low * width + F.greatest(
        -low, length_diff - (num_segments - 1 - low), (length_diff - edits) / 2
    )
    max_start = high * width + F.least(
        high, length_diff + (num_segments - 1 - high), (length_diff + edits) / 2
    )
    in_range = (F.col("last_start") >= min_start) & (F.col("start") <= max_start)
    in_doc_order = F.isnull("doc_id") | (F.col("earlier_doc") <= F.col("doc_id"))
    return (
        (F.col("earlier") != F.col("id"))
        & in_doc_order
        & (F.abs(length_diff) <= edits)
        & in_range
    )


def _count_shared_segments(
    segment_matches: DataFrame, budget: _EditBudget
) -> DataFrame:
    """Compute each pair's shared segment upper bound (``held``) and required minimum (``needed``).

    Each hot bucket is counted separately, as all matching segments of ``earlier`` or, where no
    segment was joined, as all probes of ``id``.
    """
    edits = budget.edits(F.col("size"))
    low = F.col("low")
    high = F.col("high")
    min_required = F.floor(F.col("size") / budget.width(edits)) - edits
    segment_span = high - low + 1
    probe_count = F.col("times")
    match_count = F.when(
        F.isnull("crowd"), F.least(segment_span, probe_count)
    ).otherwise(F.coalesce(segment_span, probe_count))
    max_shared = F.least(F.sum(match_count), F.max(high) - F.min(low) + 1).alias("held")
    return segment_matches.groupBy("id", "earlier", "crowd").agg(
        max_shared, F.min(min_required).alias("needed")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, budget: _EditBudget
) -> DataFrame:
    """Return the ``id`` and ``place`` of lines within the edit budget of an earlier paired line.

    The semi-join stops at the first match for each line.
    """
    edits = budget.edits(F.col("length")).alias("edits")
    renames = {"id": "earlier", "line": "partner", "place": "partner_place"}
    earlier_lines = lines.select(
        *(F.col(name).alias(new_name) for name, new_name in renames.items()), edits
    )
    earlier_lines = bloom_filter_join(
        earlier_lines, pairs, ["earlier"], "inner", "partners"
    )
    earlier_lines = earlier_lines.withColumnRenamed("id", "later").hint("merge")
    candidates = bloom_filter_join(
        lines, pairs.select("id").distinct(), ["id"], "semi", "suspects"
    )
    is_match = is_within_edit_distance(F.col("line"), F.col("partner"), F.col("edits"))
    is_match = F.when(F.col("partner_place") < F.col("place"), is_match)
    near_dups = candidates.join(
        earlier_lines, [F.col("id") == F.col("later"), is_match], "left_semi"
    )
    return near_dups.select("id", "place")


def _drop_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    key_col, removals_col = (
        unique_column_name(documents, prefix) for prefix in ("key", "cut")
    )
    line_number = F.col("place.number")
    line_numbers = F.sort_array(F.collect_set(line_number)).alias("numbers")
    exact_count = (
        F.size(F.collect_set(F.when(F.col("exact"), line_number)))
        .cast("long")
        .alias("exact")
    )
    removals = duplicates.groupBy(F.col("place.key").alias(key_col)).agg(
        F.struct(line_numbers, exact_count).alias(removals_col)
    )
    removed_numbers = F.col(removals_col)["numbers"]

    def join_kept_lines(lines: Column) -> Column:
        def slice_before(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(removed_numbers, index - 1) + 1, F.lit(0))
            return F.slice(lines, start + 1, end - start)

        kept_runs = F.transform(
            F.array_append(removed_numbers, F.size(lines)), slice_before
        )
        return F.array_join(F.flatten(kept_runs), "\n")

    lines = F.split("text", "\n")
    joined = bloom_filter_join(
        documents.withColumn(key_col, document_key()),
        removals,
        [key_col],
        "left",
        "cut-lines",
    )
    return joined.withColumns(
        {
            "text": F.when(removed_numbers.isNull(), F.col("text")).otherwise(
                bind_once(lines, join_kept_lines)
            ),
            "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
            "n_exact_lines": F.zeroifnull(F.col(removals_col)["exact"]),
            "n_near_lines": F.zeroifnull(
                F.array_size(removed_numbers) - F.col(removals_col)["exact"]
            ),
        }
    ).drop(key_col, removals_col)
