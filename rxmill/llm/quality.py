"""Rule-based quality filtering: a table of thresholds, compiled into Spark expressions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. All of them are
computed per row with built-in functions, so there is no shuffle and no Python UDF.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.columns import (
    bind_once,
    unique_column_name,
    text_or_empty,
    expand_struct,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = r"[#*$%&|<>]"
ALL_CAPS_WORD_PATTERN = r"\p{Lu}{2,}"
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui un une
    al con del el es las lo los no para por se su una y
    """.split())


class Threshold(NamedTuple):
    """Inclusive bounds for a quality metric. ``None`` leaves that side unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("shouted_word_ratio", most=0.5),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "shouted_word_ratio": ("n_shouted_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``compute_text_counts`` fields, ``failed_rules`` (out-of-range metrics) and ``kept``.

    Each threshold refers to one of those counts or to a key of ``RATIOS``. Null or empty text has
    zero counts. A ratio with a zero denominator passes, as does a metric exactly at its bound.

    Every row is evaluated, including duplicates and rows with a null id. Empty input produces
    empty output. Existing columns with the same names are overwritten.
    """
    return expand_struct(
        documents, _evaluate_thresholds(text_or_empty(), thresholds, stop_words)
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    result_col = unique_column_name(documents, "verdict")
    result = F.struct(
        _evaluate_thresholds(text_or_empty(), thresholds, stop_words).alias(result_col)
    )
    return (
        expand_struct(documents, result)
        .filter(F.col(result_col)["kept"])
        .drop(result_col)
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of text counts, splitting words on ASCII whitespace and skipping blank lines.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text.
    """
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_shouted_words": F.regexp_count(text, F.lit(ALL_CAPS_WORD_PATTERN)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_bullet_lines": F.size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return bind_once(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _evaluate_thresholds(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def apply_thresholds(counts: Column) -> Column:
        violations = [
            F.when(_violates_threshold(rule, counts), rule.measure)
            for rule in thresholds
        ]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return bind_once(compute_text_counts(text, stop_words), apply_thresholds)


def _violates_threshold(rule: Threshold, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = F.try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _starts_with_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_in_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_duplicates(values: Column) -> Column:
    def count_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.size(
            F.filter(
                sorted_values, lambda value, i: value == F.get(sorted_values, i - 1)
            )
        )

    return bind_once(F.sort_array(values), count_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using a sort to run in O(n log n), not O(n^2).

    Each n-gram is first packed into a long, with its hash in the high bits and its position in the
    low bits. Only n-grams that share a hash are then built as strings and compared exactly.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(REPEAT_NGRAM_SIZE)]

    def pack_ngram(_: Column, position: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(position)).cast("long"), 32).bitwiseOR(
            position
        )

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("words"),
            position.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
        )

    packed_ngrams = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (REPEAT_NGRAM_SIZE - 1)), pack_ngram
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return bind_once(F.sort_array(repeated["start"]), count_covered_words)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_duplicate_key)

    return bind_once(F.sort_array(values), keep_duplicates)
