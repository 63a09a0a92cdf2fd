"""Helpers for text spans: arrays of structs starting with ``kind``, ``start`` and ``end``.

Positions are zero-based code point offsets, and ``end`` is exclusive.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rxmill.llm.batches import make_text_udf
from rxmill.llm.columns import bind_once


def make_span_finder(
    find_spans: Callable[[str], Iterable[tuple]],
    prefilter_pattern: str,
    **extra_fields: pa.DataType
) -> Callable[[Column], Column]:
    """Wrap ``find_spans``, which yields ``(kind, start, end, *extra_fields)``, as a column function.

    Only texts containing a match for ``prefilter_pattern`` reach the slower Python matcher, so the
    pattern must match every text that has a span.
    """
    span_type = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), **extra_fields}
    )

    def find_spans_in_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        spans = [
            list(find_spans(text.as_py())) if hit else []
            for text, hit in zip(texts, prefilter_mask)
        ]
        return pa.array(spans, pa.list_(span_type))

    finder_udf = make_text_udf(
        find_spans_in_batch, from_arrow_type(pa.list_(span_type))
    )
    return lambda text: finder_udf(F.make_valid_utf8(text))


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries.

    Spans are sorted by start, then by their kind's index in ``kinds``. ``by_kind`` swaps these keys.
    """

    def to_sortable_label(span: Column) -> Column:
        keys = [
            span["start"].cast("long"),
            F.array_position(F.lit(list(kinds)), span["kind"]),
        ]
        sort_key = F.array(*(reversed(keys) if by_kind else keys))
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(sort_key.alias("order"), label.alias("label"))

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_label))["label"], ","
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans share one placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        redacted = F.when(span["start"] >= acc["end"], F.concat(acc["text"], segment))
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            F.coalesce(redacted, acc["text"]).alias("text"), end.alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "kind"))
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return bind_once(
        F.aggregate(
            F.sort_array(F.transform(spans, to_sort_key)), initial, redact_span
        ),
        append_remainder,
    )
