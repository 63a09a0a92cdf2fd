"""Detect credentials in text and estimate how hard each one is to guess."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.columns import (
    bind_once,
    text_digest,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from rxmill.llm.guess_cost import LEET_SUBSTITUTIONS, estimate_guess_cost, rank_words
from rxmill.llm.spans import redact_spans, make_span_finder
from rxmill.llm.words import count_words, with_dictionary_matches
from rxmill.sources.bulky import bloom_filter_join
from rxmill.sources.scratch import materialize_lookup, materialize, numbered

MIN_GUESS_BITS = 30.0

# Even random values shorter than this cannot reach MIN_GUESS_BITS, so their threshold is prorated.
FULL_THRESHOLD_LENGTH = 9

# Well-known passwords and documentation placeholders, which an attacker tries before other words.
COMMON_PASSWORDS = """
    password 123456 admin secret letmein welcome iloveyou monkey dragon sunshine football master
    login test changeme example sample dummy placeholder redacted your my here token key api user
    none null true false required optional incorrect invalid expired hidden protected
""".split()


class CredentialPattern(NamedTuple):
    """A credential detection rule. The value is the last capture group, or else the whole match.

    Matches of a ``certain`` pattern are reported regardless of their guess cost.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool


_QUOTED_VALUE = r"""["']?([^\s"'<>{}$][^\s"']*[^\s"'.,;)])"""
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        certain=True,
    ),
    CredentialPattern("access", r"AKIA[A-Z0-9]+", 16, certain=True),
    CredentialPattern("hex", r"[0-9a-f]{32,}", 32, certain=True),
    CredentialPattern(
        "password",
        r"(?i)(?<![a-z])(?:password|passwort|passwd|passphrase|passcode|pwd|contraseña|de passe)"
        + r"""["']?(?: *[:=] *| (?:is|ist|est|es|was) +)"""
        + _QUOTED_VALUE,
        6,
        certain=False,
    ),
    CredentialPattern(
        "option",
        r"--(?:password|token|secret|api-key) +" + _QUOTED_VALUE,
        6,
        certain=False,
    ),
    CredentialPattern("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 6, certain=False),
    CredentialPattern("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]+)", 12, certain=False),
)

# Any text that matches one of CREDENTIAL_PATTERNS must also match this prefilter.
PREFILTER_PATTERN = (
    "(?i:pass|pwd|secret|token|api.?key|contrase)|AKIA|Bearer|://|[0-9a-f]{32}"
)


def find_secrets(
    documents: DataFrame,
    dictionary: Iterable[str] = (),
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Add ``spans``: the kind, start, end, ``guess_bits`` and ``parts`` of each credential.

    Each matched value is segmented into the parts with the lowest guess cost, using ``dictionary``
    (lowercase words, most frequent first) as the attacker's wordlist. Assignments, access keys and
    long hexadecimal strings are always reported, and their cost indicates severity. For ambiguous
    patterns, such as "the password is ...", the value must cost at least ``min_bits``, which
    filters out placeholders and ordinary prose. The threshold is prorated by length for values
    shorter than ``FULL_THRESHOLD_LENGTH``, unless the value is a plain word preceded by a space,
    as in prose. An ambiguous match is dropped if a ``certain`` match ends at the same position.

    Each kind is matched independently, left to right and without overlap. Spans cover the whole
    match and are ordered by kind, then by start. Null or empty text has no spans. Long texts and
    values are processed in linear time without truncation.

    Every row is scanned, including duplicates and rows with a null id. Empty input produces empty
    output. Existing columns with the same names are overwritten.
    """
    spans = _find_secret_spans(text_or_empty(), dictionary, min_bits)
    return expand_struct(documents, F.struct(spans.alias("spans")))


def find_secrets_with_corpus_dictionary(
    documents: DataFrame, min_bits: float = MIN_GUESS_BITS
) -> DataFrame:
    """Like ``find_secrets``, but use the full corpus vocabulary, of any size, as the dictionary.

    Candidate values are excluded from the word counts. Otherwise an alphabetic secret would enter
    the dictionary and be scored as easy to guess.
    """

    def iter_candidates(text: str) -> Iterator[tuple]:
        for rule, match, value in _iter_credential_matches(text):
            yield rule.kind, *match.span(), rule.certain, _get_threshold_fraction(
                match
            ), value

    finder = make_span_finder(
        iter_candidates,
        PREFILTER_PATTERN,
        certain=pa.bool_(),
        share=pa.float64(),
        name=pa.string(),
    )
    key_col, spans_col = (
        unique_column_name(documents, prefix) for prefix in ("key", "spans")
    )
    keyed = documents.withColumn(
        key_col, F.coalesce(text_digest(text_or_empty()), F.lit(b""))
    )
    matches = keyed.select(
        key_col, F.posexplode(finder(text_or_empty())).alias("number", "span")
    )
    matches = materialize(
        matches.select(key_col, "number", "span.*").distinct(), "candidates"
    )
    matches = matches.join(
        materialize_lookup(
            _estimate_guess_costs(matches, _rank_corpus_words(documents)), "guesses"
        ),
        "name",
    )

    def deduplicate_spans(all_spans: Column) -> Column:
        def drop_redundant(certain_ends: Column) -> Column:
            def should_report(span: Column) -> Column:
                return span["certain"] | ~F.array_contains(certain_ends, span["end"])

            return F.filter(all_spans, should_report)["span"]

        return bind_once(
            F.filter(all_spans, lambda span: span["certain"])["end"], drop_redundant
        )

    matches = matches.filter(
        F.col("certain") | (F.col("bits") >= min_bits * F.col("share"))
    )
    span = F.struct(
        "kind", "start", "end", F.round("bits", 2).alias("guess_bits"), "parts"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("number", "certain", "end", span.alias("span")))
    )
    spans_by_text = (
        matches.groupBy(key_col)
        .agg(sorted_spans.alias(spans_col))
        .withColumn(spans_col, deduplicate_spans(F.col(spans_col)))
    )
    joined = bloom_filter_join(keyed, spans_by_text, [key_col], "left", "secrets")
    return joined.withColumn("spans", F.coalesce(spans_col, F.array())).drop(
        key_col, spans_col
    )


def redact_secrets(
    documents: DataFrame,
    dictionary: Iterable[str] = (),
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Replace each finding in ``text`` with its kind, such as ``[HEX]``. Null text stays null."""
    spans = _find_secret_spans(text_or_empty(), dictionary, min_bits)
    return documents.withColumn("text", redact_spans(F.col("text"), spans))


def _find_secret_spans(
    text: Column, dictionary: Iterable[str], min_bits: float
) -> Column:
    word_ranks = rank_words([*COMMON_PASSWORDS, *dictionary])

    def iter_scored_spans(text: str) -> Iterator[tuple]:
        certain_ends = set()
        for rule, match, value in _iter_credential_matches(text):
            guess = estimate_guess_cost(value, word_ranks)
            if rule.certain:
                certain_ends.add(match.end())
            elif (
                guess.bits < min_bits * _get_threshold_fraction(match)
                or match.end() in certain_ends
            ):
                continue
            yield rule.kind, *match.span(), round(guess.bits, 2), guess.parts

    return make_span_finder(
        iter_scored_spans,
        PREFILTER_PATTERN,
        guess_bits=pa.float64(),
        parts=pa.list_(pa.string()),
    )(text)


def _iter_credential_matches(
    text: str,
) -> Iterator[tuple[CredentialPattern, re.Match, str]]:
    """Yield matches whose value meets the pattern's ``min_length``, ordered by kind, then start."""
    for rule in CREDENTIAL_PATTERNS:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= rule.min_length:
                yield rule, match, value


def _rank_corpus_words(documents: DataFrame) -> DataFrame:
    """Rank the words outside candidate values by frequency, starting after ``COMMON_PASSWORDS``."""

    def remove_candidate_values(text: str) -> str:
        segments, cursor = [], 0
        for start, end in sorted(
            match.span(match.re.groups)
            for _, match, _ in _iter_credential_matches(text)
        ):
            segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return " ".join([*segments, text[cursor:]])

    def preprocess_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        encoded = texts.filter(prefilter_mask).cast(pa.large_binary()).to_pylist()
        cleaned = [
            remove_candidate_values(text.decode(errors="replace")) for text in encoded
        ]
        return pc.replace_with_mask(
            texts, prefilter_mask, pa.array(cleaned, texts.type)
        )

    word_counts = count_words(documents, preprocess_batch).filter(
        ~F.col("word").isin(COMMON_PASSWORDS)
    )
    sorted_words = word_counts.orderBy(F.desc("uses"), "word").select("word")
    return numbered(sorted_words, "rank", len(COMMON_PASSWORDS) + 1)


def _estimate_guess_costs(candidates: DataFrame, ranked_words: DataFrame) -> DataFrame:
    """Return the ``bits`` and ``parts`` of the lowest-cost guess for each distinct ``name``."""
    common_password_ranks = {
        word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)
    }

    def estimate_batch(values: pa.Array, dictionary_matches: pa.Array) -> pa.Array:
        guesses = []
        for value, rows in zip(values.to_pylist(), dictionary_matches):
            ranks = common_password_ranks | {
                row["word"]: row["rank"] for row in rows.as_py()
            }
            guesses.append(
                estimate_guess_cost(value, rank_words(ranks) | ranks)._asdict()
            )
        return pa.array(
            guesses, pa.struct({"bits": pa.float64(), "parts": pa.list_(pa.string())})
        )

    with_matches = with_dictionary_matches(
        candidates,
        ranked_words,
        lambda part: part.lower().translate(LEET_SUBSTITUTIONS),
    )
    guess = F.arrow_udf(estimate_batch, "bits double, parts array<string>")(
        "name", "known"
    )
    return with_matches.select("name", guess.alias("guess")).select("name", "guess.*")


def _get_threshold_fraction(match: re.Match) -> float:
    """Return the fraction of the guess-cost threshold that the matched value must reach."""
    value = match[match.re.groups]
    start = match.start(match.re.groups)
    is_word = value.isalpha() and (
        value.islower() or value.isupper() or value.istitle()
    )
    is_prose = is_word and match.string[start - 1 : start] == " "
    return 1.0 if is_prose else min(len(value) / FULL_THRESHOLD_LENGTH, 1.0)
