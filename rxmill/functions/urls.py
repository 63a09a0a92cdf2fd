"""Resolve relative URLs to absolute URLs according to RFC 3986."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
_URL_PARTS = rf"(?s)({_SCHEME}(?://[^/?#]*+)?+/)([^?#]*+)(.*)"


def get_site_root(site: Column) -> Column:
    """Return the base URL of a publishing site, without a path."""
    return F.concat(F.lit("https://"), site)


def resolve_url(href: Column, site: Column) -> Column:
    """Resolve a link against its site root and return the absolute URL."""
    url = (
        F.when(href.startswith("//"), F.concat(F.lit("https:"), href))
        .when(
            F.substring(href, 1, 1).isin("", "/", "?", "#"),
            F.concat(get_site_root(site), href),
        )
        .when(href.rlike(_SCHEME), href)
        .otherwise(F.concat(get_site_root(site), F.lit("/"), href))
    )
    has_dot_segments = (href.startswith(".") | href.contains("/.")) & url.rlike(
        _URL_PARTS
    )
    return F.when(has_dot_segments, _remove_dot_segments(url)).otherwise(url)


def _remove_dot_segments(url: Column) -> Column:
    prefix, path, suffix = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(?:\A|/)\.\.?\z", "$0/"), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.concat(prefix, F.array_join(resolved_segments, "/"), suffix)
