"""Helpers for months in source format (period, ``202101``) and stored format (label, ``2021-01``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used in resource titles.
MONTH_ABBREVIATIONS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Three word characters, whitespace and four digits, using Unicode character classes.
TITLE_MONTH_PATTERN = r"(?U)([\p{L}\p{N}_]{3})\s+(\d{4})"


def is_period(text: Column) -> Column:
    """Check whether the text is exactly ``YYYYMM`` with a month from 01 to 12."""
    return text.rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z")


def is_month_label(text: Column) -> Column:
    """Check whether the text is exactly ``YYYY-MM`` with a month from 01 to 12."""
    return text.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z")


def extract_year(month: Column) -> Column:
    """Extract the year from a period or a label."""
    return F.substring(month, 1, 4).try_cast("int")


def period_to_label(period: Column) -> Column:
    """Convert ``YYYYMM`` to ``YYYY-MM``."""
    return F.concat(F.substring(period, 1, 4), F.lit("-"), F.substring(period, 5, 2))


def date_to_label(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def first_day(label: Column) -> Column:
    """Return the first day of a ``YYYY-MM`` month as a date."""
    return F.make_date(extract_year(label), _extract_month(label), F.lit(1))


def month_index(label: Column) -> Column:
    """Convert a label to an index that increases by one per calendar month."""
    return extract_year(label) * 12 + _extract_month(label)


def index_to_label(index: Column) -> Column:
    """Convert a ``month_index`` back to a ``YYYY-MM`` label."""
    return date_to_label(F.add_months(F.lit("0000-01-01").cast("date"), index - 1))


def period_in_title(title: Column) -> Column:
    """Extract the period from a title such as ``Costs - Jan 2021``, or return null.

    Only the first month-year match is considered, and its abbreviation must match exactly.
    """
    abbreviations = F.lit([*MONTH_ABBREVIATIONS])
    month = F.array_position(
        abbreviations, F.regexp_extract(title, TITLE_MONTH_PATTERN, 1)
    )
    year = F.regexp_extract(title, TITLE_MONTH_PATTERN, 2)
    return F.when(month > 0, F.concat(year, F.lpad(month.cast("string"), 2, "0")))


def _extract_month(label: Column) -> Column:
    return F.substring(label, 6, 2).try_cast("int")
