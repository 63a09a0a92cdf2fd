"""Discover the download URLs of each site's monthly files from fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions import html_text, urls
from rxmill.functions.evaluation import with_optimizer_barrier
from rxmill.functions.months import period_in_title
from rxmill.functions.text import strip
from rxmill.schemas import FILE_PREFIX, FILE_SUFFIX

# URL and title conventions that the publishing sites use for monthly resources.
INDEX_PATH = "/dataset/monthly-costs"
RESOURCE_SEGMENT = "/resource/"
TITLE_MARKERS = ("PCA", "202")

FIRST_MONTH = "202101"

_LINK_KEY = ("site", "page_url", "position")


def is_successful_response() -> Column:
    """Check that a response is neither an HTTP error nor a timeout."""
    return F.col("http_status") < 400


def extract_links(responses: DataFrame) -> DataFrame:
    """Extract each link's document position, text and absolute URL from successful responses."""
    return _parse_links(responses).select(
        "page_url", "position", "href", "link_text", _absolute_href().alias("link_url")
    )


def discover_resources(responses: DataFrame, index_path: str = INDEX_PATH) -> DataFrame:
    """List the monthly resources on each site's index page, parsing the month from the title."""
    index_url = F.concat(urls.get_site_root(F.col("site")), F.lit(index_path))
    links = _parse_links(responses.filter(F.col("url") == index_url))
    is_resource = F.col("href").contains(RESOURCE_SEGMENT)
    for marker in TITLE_MARKERS:
        is_resource &= F.col("link_text").contains(marker)
    return links.filter(is_resource).select(
        "site",
        "position",
        F.col("link_text").alias("title"),
        _absolute_href().alias("resource_url"),
        F.substring_index("href", "/", -1).alias("resource_id"),
        with_optimizer_barrier(period_in_title(F.col("link_text")).alias("year_month")),
    )


def get_offered_months(
    responses: DataFrame, start_month: str = FIRST_MONTH, index_path: str = INDEX_PATH
) -> DataFrame:
    """Return one resource per site and month from ``start_month`` on, with its target filename.

    Duplicates are removed by keeping the first link, so that no month is combined twice.
    """
    return (
        discover_resources(responses, index_path)
        .filter(F.col("year_month") >= start_month)
        .groupBy("site", "year_month")
        .agg(
            F.min_by(
                F.struct("title", "resource_url", "resource_id"), "position"
            ).alias("first")
        )
        .select(
            "site",
            "year_month",
            "first.*",
            F.concat(F.lit(FILE_PREFIX), "year_month", F.lit(FILE_SUFFIX)).alias(
                "filename"
            ),
        )
    )


def resolve_download_urls(
    responses: DataFrame, start_month: str = FIRST_MONTH, index_path: str = INDEX_PATH
) -> DataFrame:
    """Resolve the download URL for each available month.

    Use the first link on the month's resource page that looks like a download. If there is none,
    fall back to building the URL from the resource id with the sites' usual pattern.
    """
    href = F.col("href")
    first_download_links = (
        _extract_anchors(responses)
        .select(
            *_LINK_KEY,
            with_optimizer_barrier(html_text.decode_attribute(href).alias("href"))
        )
        .filter(href.endswith(FILE_SUFFIX) | F.lower(href).contains("download"))
        .groupBy(F.col("page_url").alias("resource_url"))
        .agg(
            F.min_by("site", "position").alias("site"),
            F.min_by(href, "position").alias("href"),
        )
        .select("resource_url", _absolute_href().alias("linked_url"))
    )
    fallback_url = F.concat(
        urls.get_site_root(F.col("site")),
        F.lit(index_path + RESOURCE_SEGMENT),
        "resource_id",
        F.lit("/download"),
    )
    return (
        get_offered_months(responses, start_month, index_path)
        .join(first_download_links, "resource_url", "left")
        .select(
            "site",
            "year_month",
            "resource_url",
            "filename",
            F.coalesce("linked_url", fallback_url).alias("download_url"),
            F.col("linked_url").isNull().alias("used_fallback"),
        )
    )


def _extract_anchors(responses: DataFrame) -> DataFrame:
    """Return one row per link, with its raw HTML as ``anchor`` and its undecoded ``href``."""
    return (
        responses.filter(is_successful_response())
        .select("site", "url", F.posexplode(html_text.extract_anchors(F.col("body"))))
        .toDF(*_LINK_KEY, "anchor")
        .withColumn("position", F.col("position") + 1)
        .withColumn("href", html_text.extract_raw_href(F.col("anchor")))
    )


def _parse_links(responses: DataFrame) -> DataFrame:
    href, text = F.col("href"), F.col("link_text")
    decoded = {
        "href": html_text.decode_attribute(href),
        "link_text": html_text.decode_text(text),
    }
    return (
        _extract_anchors(responses)
        .withColumn("link_text", html_text.extract_raw_text(F.col("anchor")))
        .withColumns(decoded)
        .select(
            *_LINK_KEY, with_optimizer_barrier(href, strip(text).alias("link_text"))
        )
    )


def _absolute_href() -> Column:
    return urls.resolve_url(F.col("href"), F.col("site"))
