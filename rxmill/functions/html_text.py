"""Finding the links of an HTML page with JVM expressions."""

import html
import re
from collections.abc import Callable
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Runs of characters are atomic groups, which Java matches in a tight loop and never re-enters.
_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"(?>[^"]*)"|'(?>[^']*)'|(?!["'])(?>[^\s>]*))"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>](?>[^\s/>=]*)(?:\s*+=\s*+{_ATTRIBUTE_VALUE}|(?!\s*+=))"
_REST_OF_TAG = rf"(?>[^=>]*)(?:=\s*+{_ATTRIBUTE_VALUE}[^=>]*)*+>"
_HREF = r"[\s/]*+href(?=[\s/>=])"
_UP_TO_HREF = rf"<a{_TAG_NAME_END}(?:(?!{_HREF}){_ATTRIBUTE})*+{_HREF}"
_MARKUP = (
    r"<(?:!--(?:-?>|.*?(?:--!?>|\z))"
    r"|[/!?](?>[^>]*)>"
    rf"|script{_TAG_NAME_END}{_REST_OF_TAG}(?>[^<]*)(?:<(?!/script{_TAG_NAME_END})[^<]*)*+"
    rf"|style{_TAG_NAME_END}{_REST_OF_TAG}(?>[^<]*)(?:<(?!/style{_TAG_NAME_END})[^<]*)*+"
    rf"|[a-z]{_REST_OF_TAG})"
)
_MARKUP_AND_TEXT = rf"(?>(?:{_MARKUP}|<(?![a-z/!?]))[^<]*)"

# Each match starts where the last one ended and steps over whole comments, scripts and tags, so
# text in them that merely looks like a link is never taken for one.
_NEXT_LINK = (
    rf"(?is)\G(?>[^<]*)(?:(?!{_UP_TO_HREF}){_MARKUP_AND_TEXT})*+"
    rf"(<a{_TAG_NAME_END}{_REST_OF_TAG}(?>[^<]*)(?:(?!</?a{_TAG_NAME_END}){_MARKUP_AND_TEXT})*+)"
)
_HREF_VALUE = (
    rf"""(?i)\A{_UP_TO_HREF}\s*+=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
)

_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([0-9A-Za-z]+[;=]?))")


def extract_anchors(page: Column) -> Column:
    """The source of every ``<a>`` element that has an ``href``, in document order."""
    return F.regexp_extract_all(page, F.lit(_NEXT_LINK), 1)


def extract_raw_href(anchor: Column) -> Column:
    """An anchor's ``href`` without its quotes, entities not yet decoded."""
    return F.regexp_extract(anchor, _HREF_VALUE, 1)


def extract_raw_text(anchor: Column) -> Column:
    """An anchor's text without any markup, entities not yet decoded."""
    return F.regexp_replace(anchor, f"(?is){_MARKUP}", "")


def decode_text(text: Column) -> Column:
    """Decode the named and numeric entities of element text."""
    return _decode_entities(text, html.unescape)


def decode_attribute(value: Column) -> Column:
    """Decode the entities of an attribute, in which ``?a=1&copy=2`` holds none."""
    return _decode_entities(value, _unescape_attribute)


def _decode_entities(text: Column, unescape: Callable[[str], str]) -> Column:
    """Only values with an ampersand are sent to Python, which has the table of entities."""

    @F.arrow_udf(StringType())
    def decode_entities(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()
        decoded = pa.array(map(unescape, distinct.dictionary.to_pylist()), pa.string())
        return decoded.take(distinct.indices)

    return F.coalesce(decode_entities(F.when(text.contains("&"), text)), text)


def _unescape_attribute(value: str) -> str:
    def decode(entity: re.Match) -> str:
        return (
            html.unescape(entity[0])
            if entity[1] is None
            else html5.get(entity[1], entity[0])
        )

    return _ENTITY.sub(decode, value)
