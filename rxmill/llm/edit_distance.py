"""Banded bit-parallel edit distance as a Spark expression.

Based on Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances"
(2003). A machine word encodes the deltas between adjacent cells in a diagonal band of the DP
matrix. The band moves down one row per column, so one word suffices for texts of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxmill.llm.columns import bind_once

# The band has two diagonals per edit plus one, and must not overflow a signed 64-bit sum.
MAX_BUILTIN_EDITS = 30

# Above roughly this length, a bit-parallel pass is cheaper than filling the band cell by cell.
LONG_TEXT_LENGTH = 4096

# Up to this length, the exact distance is no more expensive to compute than its bounds.
SHORT_TEXT_LENGTH = 128

# Longer texts are also compared in chunks, aligned on an anchor substring found in both texts.
CHUNK_LENGTH = 128
MIN_CHUNKS = 8
ANCHOR_LENGTH = 12

# The lower bound uses slices as long as the edit limit, but no shorter than this.
MIN_SLICE_LENGTH = 48

# Binary search steps needed to find a common prefix or suffix to within 1/256 of the text length.
BISECTION_STEPS = 8

# A mismatched word longer than this is counted as a full replacement.
LONG_WORD_LENGTH = 64


def is_within_edit_distance(left: Column, right: Column, limit: Column) -> Column:
    """Check whether the Levenshtein distance is at most ``limit``, which may be any size per row.

    Falls back to Spark's ``levenshtein`` with ``limit`` as the threshold. That is quadratic in the
    text length, so the common prefix and suffix are trimmed and cheaper bounds are tried first.
    Unrelated texts are rejected by comparing only the start of the trimmed texts. Three upper
    bounds accept near duplicates early: word by word, chunk by chunk, and the bit-parallel band. A
    lower bound rejects texts that are similar but over the limit. Its cost grows with the limit, so
    it runs last when the limit is large.
    """

    def is_within_limit(left_text: Column, right_text: Column) -> Column:
        return F.call_function("levenshtein", left_text, right_text, limit) >= 0

    def check_trimmed(trimmed: Column) -> Column:
        left_text, right_text, min_length, length_diff = (
            trimmed[name] for name in ("one", "other", "shorter", "slant")
        )
        # Removing the same number of trailing characters from both texts never increases the distance.
        left_prefix = F.left(left_text, 2 * limit + F.greatest(length_diff, F.lit(0)))
        right_prefix = F.left(
            right_text, 2 * limit + F.greatest(-length_diff, F.lit(0))
        )
        chunk_bound = _upper_bound_by_chunks(left_text, right_text, limit)
        use_band = (min_length > LONG_TEXT_LENGTH) & (
            F.abs(length_diff) <= MAX_BUILTIN_EDITS
        )
        exceeds_limit = _lower_bound_by_slices(trimmed, limit) > limit
        early_result = (
            F.when(F.abs(length_diff) > limit, False)
            .when((min_length <= SHORT_TEXT_LENGTH) | (min_length / 2 <= limit), None)
            .when(
                (limit <= LONG_TEXT_LENGTH)
                & ~is_within_limit(left_prefix, right_prefix),
                False,
            )
            .when(_upper_bound_by_words(left_text, right_text) <= limit, True)
            .when((limit <= CHUNK_LENGTH) & exceeds_limit, False)
            .when(
                (min_length > MIN_CHUNKS * CHUNK_LENGTH) & (chunk_bound <= limit), True
            )
            .when(
                use_band
                & (
                    banded_edit_distance(left_text, right_text, MAX_BUILTIN_EDITS)
                    <= limit
                ),
                True,
            )
            .when((limit > CHUNK_LENGTH) & exceeds_limit, False)
        )
        return F.coalesce(early_result, is_within_limit(left_text, right_text))

    return bind_once(_trim_common_affixes(left, right), check_trimmed)


def _trim_common_affixes(left: Column, right: Column) -> Column:
    """Trim most of the common prefix and suffix of two texts, which preserves their distance.

    Returns a struct of the trimmed texts (``one``, ``other``), their minimum length (``shorter``),
    and the left length minus the right length (``slant``).
    """

    def trim(texts: Column) -> Column:
        left_bytes = texts["raw"]
        right_bytes = texts["raw_other"]
        min_bytes = F.least(F.length(left_bytes), F.length(right_bytes))
        min_length = F.least(texts["length"], texts["other_length"])

        def count_common_bytes(get_affix: Callable[[Column, Column], Column]) -> Column:
            def extend_match(matched: Column, step: Column) -> Column:
                candidate = matched + F.call_function("shiftright", min_bytes, step)
                return F.when(
                    get_affix(left_bytes, candidate)
                    == get_affix(right_bytes, candidate),
                    candidate,
                ).otherwise(matched)

            return F.aggregate(
                F.lit([*range(1, BISECTION_STEPS + 1)]), F.lit(0), extend_match
            )

        def count_prefix_chars(num_bytes: Column) -> Column:
            return F.length(F.substring(left_bytes, 1, num_bytes).cast("string"))

        def strip_affixes(affix_lengths: Column) -> Column:
            start = affix_lengths[0] + 1
            num_removed = F.least(affix_lengths[0] + affix_lengths[1], min_length)
            return F.struct(
                F.substring(left, start, texts["length"] - num_removed).alias("one"),
                F.substring(right, start, texts["other_length"] - num_removed).alias(
                    "other"
                ),
                (min_length - num_removed).alias("shorter"),
                (texts["length"] - texts["other_length"]).alias("slant"),
            )

        prefix_bytes = count_common_bytes(
            lambda text, count: F.substring(text, 1, count)
        )
        suffix_bytes = count_common_bytes(
            lambda text, count: F.substring(text, -count, count)
        )
        prefix_chars = F.greatest(count_prefix_chars(prefix_bytes + 1) - 1, F.lit(0))
        return bind_once(
            F.array(
                prefix_chars,
                texts["length"]
                - count_prefix_chars(F.length(left_bytes) - suffix_bytes),
            ),
            strip_affixes,
        )

    binary_cols = left.cast("binary").alias("raw"), right.cast("binary").alias(
        "raw_other"
    )
    length_cols = F.length(left).alias("length"), F.length(right).alias("other_length")
    return bind_once(F.struct(*binary_cols, *length_cols), trim)


def _lower_bound_by_slices(trimmed: Column, limit: Column) -> Column:
    """Return a lower bound for distances within ``limit``, stopping early once it exceeds ``limit``.

    From the shorter text to the longer, the distance is the length difference plus one per
    substitution and two per deletion. Within the limit, each slice of the shorter text aligns
    inside a window of the longer one, and contributes at least its distance to that window minus
    their length difference.
    """
    length_diff = trimmed["slant"]
    abs_length_diff = F.abs(trimmed["slant"])
    shorter = F.when(length_diff < 0, trimmed["one"]).otherwise(trimmed["other"])
    longer = F.when(length_diff < 0, trimmed["other"]).otherwise(trimmed["one"])
    slice_length = F.greatest(limit, F.lit(MIN_SLICE_LENGTH))
    max_deletions = F.shiftright(limit - abs_length_diff, 1)

    def count_extra_edits(pair: Column) -> Column:
        text_slice, window = pair[0], pair[1]
        edits = (
            F.levenshtein(text_slice, window) - F.length(window) + F.length(text_slice)
        )
        return F.when(window.contains(text_slice), 0).otherwise(edits)

    def add_slice(acc: Column, start: Column) -> Column:
        window_start = F.greatest(start - max_deletions, F.lit(0))
        window_end = start + slice_length + abs_length_diff + max_deletions
        pair = F.substring(shorter, start + 1, slice_length), F.substring(
            longer, window_start + 1, window_end - window_start
        )
        extra_edits = bind_once(F.array(*pair), count_extra_edits)
        return F.when(acc > limit, acc).otherwise(acc + extra_edits)

    return F.aggregate(
        F.sequence(F.lit(0), trimmed["shorter"], slice_length),
        abs_length_diff,
        add_slice,
    )


def _upper_bound_by_words(left: Column, right: Column) -> Column:
    """Return an upper bound on the distance by aligning the words of both texts by position."""

    def count_word_edits(left_word: Column, right_word: Column) -> Column:
        max_length = F.greatest(F.length(left_word), F.length(right_word))
        return (
            F.when(left_word == right_word, 0)
            .when(
                left_word.isNull()
                | right_word.isNull()
                | (max_length > LONG_WORD_LENGTH),
                max_length + 1,
            )
            .otherwise(F.levenshtein(left_word, right_word))
        )

    word_edits = F.zip_with(F.split(left, " "), F.split(right, " "), count_word_edits)
    return F.aggregate(word_edits, F.lit(0), lambda acc, x: acc + x)


def _upper_bound_by_chunks(left: Column, right: Column, limit: Column) -> Column:
    """Sum the distances between aligned chunks, stopping early once the sum exceeds ``limit``.

    Any split gives an upper bound. Splitting at a shared anchor keeps it tight after an insertion.
    """

    def build_state(left_rest: Column, right_rest: Column, edits: Column) -> Column:
        return F.struct(
            left_rest.alias("one"), right_rest.alias("other"), edits.alias("edits")
        )

    def consume_chunk(acc: Column, _: Column) -> Column:
        left_rest = acc["one"]
        right_rest = acc["other"]
        edits = acc["edits"]

        def split_at(end: Column) -> Column:
            left_chunk = F.left(left_rest, F.lit(CHUNK_LENGTH))
            right_chunk = F.left(right_rest, end)
            chunk_edits = F.when(left_chunk == right_chunk, 0).otherwise(
                F.levenshtein(left_chunk, right_chunk)
            )
            remainders = F.substr(left_rest, F.lit(CHUNK_LENGTH + 1)), F.substr(
                right_rest, end + 1
            )
            return build_state(*remainders, edits + chunk_edits)

        anchor = F.substring(left_rest, CHUNK_LENGTH + 1, ANCHOR_LENGTH)
        anchor_pos = F.position(
            anchor, F.left(right_rest, limit - edits + CHUNK_LENGTH + ANCHOR_LENGTH)
        )
        is_shifted = (
            F.substring(right_rest, CHUNK_LENGTH + 1, ANCHOR_LENGTH) != anchor
        ) & (anchor_pos > 0)
        end = F.when(is_shifted, anchor_pos - 1).otherwise(CHUNK_LENGTH)
        return F.when(edits > limit, acc).otherwise(bind_once(end, split_at))

    chunk_indices = F.sequence(F.lit(0), F.floor(F.length(left) / CHUNK_LENGTH))
    initial_state = build_state(left, right, F.lit(0))
    return F.aggregate(
        chunk_indices,
        initial_state,
        consume_chunk,
        lambda acc: acc["edits"] + F.length(acc["other"]),
    )


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``limit``."""
    if not 0 <= limit <= MAX_BUILTIN_EDITS:
        raise ValueError(f"The limit must lie between 0 and {MAX_BUILTIN_EDITS}")
    band_mask = 2 ** (2 * limit + 1) - 1
    above_first_row_mask = 2**limit - 1

    def compute_distance(pair: Column) -> Column:
        row_chars = pair["rows"]
        column_chars = pair["columns"]
        length_diff = F.size(row_chars) - F.size(column_chars)

        def build_match_mask(char: Column, column_idx: Column) -> Column:
            """Return a bitmask with bit k set if row k of the band matches this column's character."""
            bits = (
                F.when(
                    F.get(row_chars, column_idx + (k - limit)) == char, 2**k
                ).otherwise(0)
                for k in range(2 * limit + 1)
            )
            return sum(bits, F.lit(0).cast("long"))

        def advance_column(state: Column, match_mask: Column) -> Column:
            vertical_pos = state["rising"]
            vertical_neg = state["falling"]

            def build_next_state(diagonal_zero: Column) -> Column:
                horizontal_pos = vertical_neg.bitwiseOR(
                    F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
                )
                horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
                shifted_zero = F.shiftright(diagonal_zero, 1)
                return _build_dp_state(
                    horizontal_neg.bitwiseOR(
                        F.bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
                    ).bitwiseAND(band_mask),
                    shifted_zero.bitwiseAND(horizontal_pos),
                    state["edits"] + 1 - F.getbit(diagonal_zero, length_diff + limit),
                )

            carry = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            diagonal_zero = (
                carry.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )
            return F.when(state["edits"] > limit, state).otherwise(
                bind_once(diagonal_zero, build_next_state)
            )

        initial_state = _build_dp_state(
            F.lit(band_mask - above_first_row_mask),
            F.lit(above_first_row_mask),
            F.abs(length_diff),
        )
        final_state = F.aggregate(
            F.transform(column_chars, build_match_mask), initial_state, advance_column
        )
        return bind_once(
            final_state["edits"], lambda edits: F.when(edits <= limit, edits)
        )

    row_chars, column_chars = (
        F.array_remove(F.split(text, ""), "") for text in (left, right)
    )
    return bind_once(
        F.struct(row_chars.alias("rows"), column_chars.alias("columns")),
        compute_distance,
    )


def _build_dp_state(
    vertical_pos: Column, vertical_neg: Column, edits: Column
) -> Column:
    """Pack a DP column's +1 and -1 vertical delta bitmasks and its value on the final diagonal."""
    return F.struct(
        vertical_pos.cast("long").alias("rising"),
        vertical_neg.cast("long").alias("falling"),
        edits.cast("int").alias("edits"),
    )
