"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(*columns: Column) -> Column:
    """Project the named columns through a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter below the generator that produces the columns.
    """
    return F.inline(F.array(F.struct(*columns)))


def constant(values: list, schema: str) -> Column:
    """Build a large literal from one JSON string, parsed once during constant folding."""
    return F.from_json(F.lit(json.dumps(values)), schema)
