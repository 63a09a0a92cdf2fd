"""Compare extracted links, resources and download URLs with Python's built-in HTML parser."""

import random
from datetime import datetime

from rxmill.operators import discovery
from rxmill.plans import ingestion
from tests import brute_force
from tests.helpers import to_multiset, make_df


def collect_links(spark, pages):
    rows = [
        (str(i), "s", datetime(2026, 1, 1), 200, page) for i, page in enumerate(pages)
    ]
    links_by_page = [[] for _ in pages]
    for link in sorted(
        discovery.extract_links(make_df(spark, "portal_responses", rows)).collect()
    ):
        links_by_page[int(link.page_url)].append((link.href, link.link_text))
    return links_by_page


def test_links_match_reference(spark, folder):
    pages = brute_force.get_successful_responses(folder)
    expected = [
        (url, *link) for url, page in pages.items() for link in brute_force.links(page)
    ]
    assert to_multiset(ingestion.extract_links(spark, folder)) == to_multiset(expected)


def test_resources_match_reference(spark, folder):
    assert to_multiset(ingestion.discover_resources(spark, folder)) == to_multiset(
        brute_force.extract_resources(folder)
    )


def test_download_urls_match_reference(spark, folder):
    expected = brute_force.resolve_download_urls(folder)
    assert to_multiset(ingestion.resolve_download_urls(spark, folder)) == to_multiset(
        expected
    )


def test_start_month_is_configurable(spark, awkward):
    months_df = ingestion.offered_months(spark, awkward, "202107")
    assert sorted(row.year_month for row in months_df.collect()) == [
        "202107",
        "202108",
        "202109",
    ]


def test_link_extraction_handles_html_edge_cases(spark):
    expected = {
        "<A\n HREF = 'x'>One</A >": [("x", "One")],
        "<a data-href=no title='a > b' href=x/y>t</a>": [("x/y", "t")],
        '<a title=" href=no" href="1" href="2">t</a>': [("1", "t")],
        "<a href>bare</a><a name=top>no</a><abbr href=no>no</abbr>": [("", "bare")],
        '<img alt="<a href=no>"><a href="it\'s">1 < 2</a>': [("it's", "1 < 2")],
        "<!-- <a href=no> --><STYLE><a href=no></style ><a href=x></a>": [("x", "")],
        "<script>'<!--'</script><a href=x>a<!-- </a> --><i>b</i></a>c": [("x", "ab")],
        "<a href=1>first<a href=2>never closed": [
            ("1", "first"),
            ("2", "never closed"),
        ],
        '<a href="?a&amp;b&copy=1&#x41;">&nbsp;&lt;b&gt; &amp;amp; &#150;</a>': [
            ("?a&b&copy=1A", "<b> &amp; –")
        ],
        "<a href=x>kept</a><!-- open <a href=no>": [("x", "kept")],
        '<a href="cut off': [],
    }
    assert collect_links(spark, list(expected)) == list(expected.values())


def test_random_markup_matches_stdlib_parser(spark):
    fragments = [
        *(
            "<a href=p>",
            "<A HREF='q&amp;r'>",
            '<a id="a>b" href="/s">',
            "<a>",
            "</a>",
            "</A>",
        ),
        *(
            "<b>",
            "</b>",
            "<br/>",
            "<!-- <a href=c> -->",
            "<script>x='<a href=d>'</script>",
        ),
        *(
            "<style>a{}</style>",
            "<!DOCTYPE html>",
            " text ",
            "é",
            "&eacute; ",
            "& ",
            "< ",
            "\n",
        ),
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    expected = [
        [link[1:3] for link in brute_force.links({"site": "s", "body": p})]
        for p in pages
    ]
    assert collect_links(spark, pages) == expected


def test_large_page_is_fully_parsed(spark):
    filler = "<p class='x'>words</p><!-- note -->" * 50_000
    (links,) = collect_links(
        spark, [f"{filler}<a href=1>{filler}</a>{filler}<a href=2>last</a>"]
    )
    assert links == [("1", "words" * 50_000), ("2", "last")]
