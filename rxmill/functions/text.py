"""Clean and normalize names and numbers stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders written by spreadsheets and statistics tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,12}(?:\.[0-9]{1,6})?\z"

# Latin-1, excluding the three letters with no uppercase form in Latin-1.
_SIMPLE_CASE_PATTERN = r"\A[\x00-\xff&&[^\xb5\xdf\xff]]*\z"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace, including tabs and no-break spaces, from both ends."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_visible_ascii_ends = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(has_visible_ascii_ends, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``ULM'S-END`` becomes ``Ulm'S-End``."""
    is_ascii_words = text.rlike(r"\A[A-Za-z ]*\z")
    return F.when(is_ascii_words, F.initcap(text)).otherwise(
        _capitalise_letter_runs(text)
    )


def title_key(text: Column) -> Column:
    """Return a grouping key that is equal for two names if and only if their title case is equal.

    For nearly all names the key is the lowercased name, which is far cheaper per row than
    title-casing. ``title_from_key`` then applies title case once per group.
    """
    title_cased = _capitalise_letter_runs(text)
    return (
        F.when(_has_simple_case(text), F.lower(text))
        .when(title_cased.rlike(_SIMPLE_CASE_PATTERN), F.lower(title_cased))
        .otherwise(title_cased)
    )


def title_from_key(key: Column) -> Column:
    """Convert a ``title_key`` to its title-cased name."""
    return F.when(_has_simple_case(key), title_case(key)).otherwise(key)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and common missing-value placeholders with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def plain_number(text: Column) -> Column:
    """Parse an unpadded decimal such as ``12`` or ``-0.50``; return null for any other text."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("decimal(18,6)"))


def _capitalise_letter_runs(text: Column) -> Column:
    """Capitalise letter runs via a temporary leading space, as ``initcap`` splits only on spaces."""
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def _has_simple_case(text: Column) -> Column:
    is_ascii = F.length(text) == F.octet_length(text)
    return is_ascii | text.rlike(_SIMPLE_CASE_PATTERN)
