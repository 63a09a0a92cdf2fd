"""Column helpers that let operators work alongside arbitrary input columns."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text, for use as a join or grouping key."""
    return F.unhex(F.md5(text))


def document_key() -> Column:
    """Return a document key hashed from both id and text, since ids may be null or duplicated.

    The key is made non-nullable so that joins do not hash each text again just for a null check.
    """
    return F.coalesce(
        text_digest(F.concat(text_or_empty("doc_id"), F.lit("\n"), text_or_empty())),
        F.lit(b""),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column.

    The struct goes through a single-row ``explode`` so that predicate pushdown cannot inline its
    expression into downstream filters and recompute it.
    """
    temp_name = unique_column_name(df, "record")
    df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
