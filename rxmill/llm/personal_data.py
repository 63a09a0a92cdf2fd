"""PII detection and redaction using regex matching, validators and context-based scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.columns import text_or_empty, expand_struct
from rxmill.llm.spans import redact_spans, make_span_finder

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build|example|invoice|isbn|order|part|serial|sku|tracking|version"
)


class Recognizer(NamedTuple):
    """The regex pattern, validator, base score and context words for one kind of PII."""

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    support_words: str


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn check digit of a payment card number (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 check digits of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def is_valid(value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return is_valid


def _has_domain(value: str) -> bool:
    return "@" in value


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] != 0
    except ValueError:
        return False


def _is_issued_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


CARD_CONTEXT_WORDS = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
PHONE_CONTEXT_WORDS = "call|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
IP_CONTEXT_WORDS = "address|client|host|ip|ipv4|ipv6|login|server"

# The email pattern also consumes runs with no domain, and the IPv4 pattern only starts at the first
# digit of a number. Otherwise the regex engine would retry a long run from every position.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _has_domain,
        0.9,
        "contact|correo|courriel|email|mail|mailto",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ipv4, 0.75, IP_CONTEXT_WORDS
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _make_digit_validator(16, 19, passes_luhn),
        0.8,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.75,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        passes_mod_97,
        0.9,
        "account|bank|compte|cuenta|iban|konto|transfer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])+",
        _make_digit_validator(13, 15, passes_luhn),
        0.3,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _make_digit_validator(10, 10),
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_issued_ssn,
        0.3,
        "social security|ssn|taxpayer",
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans``: the kind, start, end and score of each PII match, ordered by kind, then start.

    Each kind is matched independently, leftmost first and without overlap, and a match that fails
    validation is not retried. A positive context word within 40 characters raises the score, and a
    negative one lowers it. At the default ``min_score``, valid email and IPv4 addresses, full-length
    card numbers, international phone numbers and IBANs are always reported, whereas short card
    numbers, local phone numbers and social security numbers need a positive context word.

    A null or empty text has no spans. Long texts are scanned in full, in linear time.

    Rows are processed independently, including duplicates and rows with a null id. Empty input
    gives empty output. The added column overwrites an existing column of the same name.
    """
    spans = _find_pii_spans(text_or_empty(), min_score, recognizers)
    return expand_struct(documents, F.struct(spans.alias("spans")))


def redact_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII match in ``text`` with its kind, such as ``[EMAIL]``. Null text stays null."""
    spans = _find_pii_spans(text_or_empty(), min_score, RECOGNIZERS)
    return documents.withColumn("text", redact_spans(F.col("text"), spans))


def _find_pii_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    def find_valid_matches(text: str) -> Iterator[tuple]:
        for recognizer in recognizers:
            for match in re.finditer(recognizer.pattern, text, re.ASCII):
                if recognizer.confirms(match[0]):
                    start, end = match.span()
                    left_context = text[max(0, start - CONTEXT_CHARS) : start]
                    yield recognizer.kind, start, end, f"{left_context} {text[end : end + CONTEXT_CHARS]}"

    def score_span(span: Column) -> Column:
        def context_weight(words: str, value: float) -> Column:
            return F.when(
                span["context"].rlike(rf"(?iU)\b(?:{words})\b"), value
            ).otherwise(0.0)

        scores_by_kind = [
            F.when(
                span["kind"] == kind,
                score + context_weight(context_words, CONTEXT_BONUS),
            )
            for kind, _, _, score, context_words in recognizers
        ]
        score = F.least(
            F.coalesce(*scores_by_kind)
            - context_weight(NEGATIVE_CONTEXT_WORDS, NEGATIVE_CONTEXT_PENALTY),
            F.lit(1.0),
        )
        return span.withField("score", F.round(score, 4)).dropFields("context")

    prefilter_pattern = (
        "[0-9@]|[A-Fa-f]{4}:" if set(recognizers) <= set(RECOGNIZERS) else ""
    )
    candidate_spans = make_span_finder(
        find_valid_matches, prefilter_pattern, context=pa.string()
    )(text)
    return F.filter(
        F.transform(candidate_spans, score_span),
        lambda span: span["score"] >= min_score,
    )
