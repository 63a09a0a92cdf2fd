"""Parse CSV text into records and fields using native Spark expressions.

Spark's CSV reader binds columns by position across all files in a read and cannot reject a whole
file. Landed files need per-file column mapping and rejection, so each is parsed as text with its
own header.

A field that starts with a double quote runs to the closing quote and may contain commas, line
breaks and doubled quotes; any other quote is literal. The patterns use atomic groups and possessive
quantifiers to avoid backtracking, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_UNQUOTED_TEXT = r"(?>[^,\r\n]*)"
_QUOTED_CONTENT = r'(?>[^"]*)(?:""[^"]*)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_TEXT}(?:\r(?!\n){_UNQUOTED_TEXT})*+'
_BEFORE_FIELD = rf"\A|\A{BYTE_ORDER_MARK}|[,\n]"
_START_OF_RECORD = rf"\G(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)"
_END_OF_RECORD = r"(?=\r?\n|\z)"


def first_record(content: Column) -> Column:
    """Return the first CSV record, or ``''`` if there is no complete record."""
    record_pattern = rf"({_FIELD}(?:,{_FIELD})*+){_END_OF_RECORD}"
    return F.regexp_extract(content, _START_OF_RECORD + record_pattern, 1)


def records(content: Column, max_fields: Column) -> Column:
    """Split CSV text into records, header included, skipping empty lines and any byte-order mark.

    Parsing stops at an unclosed quote or a record with more than ``max_fields`` fields, in which
    case the array ends with ``''``.
    """
    pattern = F.concat(
        F.lit(rf"{_START_OF_RECORD}(?:({_FIELD}(?:,{_FIELD}){{0,"),
        (max_fields - 1).cast("string"),
        F.lit(rf"}}+){_END_OF_RECORD}|(?s).*+)"),
    )
    return F.regexp_extract_all(content, pattern, 1)


def is_malformed(parsed_records: Column) -> Column:
    """Check whether ``records`` stopped at a parse error or received null input."""
    return F.coalesce(F.array_contains(parsed_records, ""), F.lit(True))


def has_unclosed_quote(content: Column) -> Column:
    """Check whether the text ends inside a quoted field."""
    quote_pattern = rf'(?<={_BEFORE_FIELD})"{_QUOTED_CONTENT}"|(?<!{_BEFORE_FIELD})"'
    return ~content.rlike(rf'\A(?>[^"]*)(?:(?:{quote_pattern})[^"]*)*+\z')


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; trailing text is kept."""
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"', 1)
    trailing_text = F.regexp_replace(field, rf'\A"{_QUOTED_CONTENT}"', "")
    value = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), value).otherwise(field)
