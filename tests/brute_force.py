"""Slow, pure Python reference implementations of the ingestion steps, independent of the library."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin

from pandas.io.parsers.readers import STR_NA_VALUES

from tests.helpers import records

COLUMNS = ["YEAR_MONTH", "REGION_NAME", "BNF_CHEMICAL_SUBSTANCE", "ITEMS", "NIC"]
MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
INDEX_PATH = "/dataset/monthly-costs"


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.is_open = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self.is_open = bool(hrefs)
            self.found += [[href, ""] for href in hrefs[:1]]

    def handle_endtag(self, tag):
        self.is_open = self.is_open and tag != "a"

    def handle_data(self, data):
        if self.is_open and self.cdata_elem not in ("script", "style"):
            self.found[-1][1] += data


def get_successful_responses(folder):
    responses = [
        r for r in records(folder, "portal_responses") if r["http_status"] is not None
    ]
    return {r["url"]: r for r in responses if r["http_status"] < 400}


def links(response):
    parser = _LinkParser()
    parser.feed(response["body"] or "")
    parser.close()
    return [
        (position, href, text.strip(), urljoin(f"https://{response['site']}", href))
        for position, (href, text) in enumerate(parser.found, start=1)
    ]


def extract_resources(folder):
    for url, page in get_successful_responses(folder).items():
        if url == f"https://{page['site']}{INDEX_PATH}":
            for position, href, title, resource_url in links(page):
                if "/resource/" in href and "PCA" in title and "202" in title:
                    resource_id = href.rpartition("/")[2]
                    yield page[
                        "site"
                    ], position, title, resource_url, resource_id, _parse_month(title)


def _parse_month(title):
    match = re.search(r"(\w{3})\s+(\d{4})", title)
    return (
        f"{match[2]}{MONTH_ABBREVIATIONS.index(match[1]) + 1:02d}"
        if match and match[1] in MONTH_ABBREVIATIONS
        else None
    )


def resolve_download_urls(folder, start_month="202101"):
    pages = get_successful_responses(folder)
    seen = set()
    for site, _, _, resource_url, resource_id, month in sorted(
        extract_resources(folder)
    ):
        if month and month >= start_month and (site, month) not in seen:
            seen.add((site, month))
            page_links = links(pages[resource_url]) if resource_url in pages else []
            download_urls = [
                u
                for _, h, _, u in page_links
                if h.endswith(".csv") or "download" in h.lower()
            ]
            url = (
                download_urls[0]
                if download_urls
                else f"https://{site}{INDEX_PATH}/resource/{resource_id}/download"
            )
            yield site, month, resource_url, f"PCA_{month}.csv", url, not download_urls


def read_landed_files(folder):
    return {
        (f["site"], f["filename"]): f["content"]
        for f in records(folder, "landed_files")
    }


def expected_downloads(folder):
    """Yield the site, month, filename, URL, status and saved content for each available month."""
    pages = get_successful_responses(folder)
    files = read_landed_files(folder)
    log = records(folder, "download_log")
    completed = {
        (row["site"], row["year_month"]) for row in log if row["status"] == "success"
    }
    for site, month, _, filename, url, _ in resolve_download_urls(folder):
        if (site, month) in completed and (site, filename) in files:
            yield site, month, filename, url, "skipped", files[site, filename]
        elif url in pages:
            yield site, month, filename, url, "success", pages[url]["body"] or ""
        else:
            yield site, month, filename, url, "failed", None


def parse_csv_records(content):
    """Parse CSV character by character into lists of fields; return None on an unclosed quote."""
    text, pos = content.removeprefix(chr(0xFEFF)), 0
    rows = []
    fields = [""]
    line_start = 0
    field_start = 0
    in_quotes = False
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        if in_quotes and pair == '""':
            fields[-1] += '"'
            pos += 1
        elif char == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and char == ",":
            fields.append("")
            field_start = pos + 1
        elif not in_quotes and (char == "\n" or pair == "\r\n"):
            rows += [fields] if pos > line_start else []
            pos += pair == "\r\n"
            fields = [""]
            line_start = pos + 1
            field_start = pos + 1
        else:
            fields[-1] += char
        pos += 1
    return None if in_quotes else rows + ([fields] if pos > line_start else [])


def parse_file(content):
    """Return a file's status, its five-column rows and the columns missing from its header."""
    csv_records = parse_csv_records(content)
    if csv_records is None or any(
        len(record) > len(csv_records[0]) for record in csv_records
    ):
        return "unreadable", [], None
    if not csv_records:
        return "empty", [], None
    header, *body = csv_records
    missing_columns = [name for name in COLUMNS if name not in header]
    if missing_columns == COLUMNS:
        return "no_columns", [], None
    record_dicts = [
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in body
    ]
    values = [[record.get(name, "") for name in COLUMNS] for record in record_dicts]
    rows = [
        tuple(None if value in STR_NA_VALUES else value for value in row)
        for row in values
    ]
    return "read", rows, ",".join(missing_columns)


def staged(contents, substances):
    """Sum items and cost by month label, region and substance for the given file contents."""
    sums = defaultdict(lambda: [0, 0])
    for row in (
        row for content in contents for row in parse_file(content)[1] if None not in row
    ):
        month, region, substance, *measures = row
        if (
            all(
                re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]{1,6})?", value)
                for value in measures
            )
            and re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month)
            and substance.strip() in substances
        ):
            total = sums[
                f"{month[:4]}-{month[4:]}", region.strip().title(), substance.strip()
            ]
            total[:] = [acc + Decimal(value) for acc, value in zip(total, measures)]
    precision = Decimal("0.01")
    return {
        key: (int(n), nic.quantize(precision, ROUND_HALF_EVEN))
        for key, (n, nic) in sums.items()
    }


def read_listed_substances(folder):
    return {row["bnf_chemical_substance"] for row in records(folder, "substance_list")}
