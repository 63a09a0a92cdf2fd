"""Small edge-case tables: ties, rounding midpoints, zero divisors, gaps, orphans and malformed text.

All names, URLs and figures are synthetic.
"""

import calendar
import itertools
import random
from datetime import datetime, timedelta
from decimal import Decimal

from rxmill.plans.defaults import DRUG, RAW_REGIONS

START_TIME = datetime(2021, 3, 1)
DRUGS = [
    DRUG,
    "Alpha",
    "Beta",
    "Éclat",
    "alpha",
    "Free",
    "Twin A",
    "Twin B",
    "Void",
    "Xi",
    "Yps",
]
REGIONS = [
    "North Velmark",
    "Kestrane",
    "",
    "Île Sud",
    "Early",
    "Late",
    "Once",
    "L" + "o" * 120,
]
CSV_HEADER = "YEAR_MONTH,REGION_NAME,BNF_CHEMICAL_SUBSTANCE,ITEMS,NIC"


def build_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        **_make_warehouse_tables(rng),
        "forecasts": _make_forecast_rows(rng),
        "prescribing_rows": _make_prescribing_rows(rng),
        "substance_list": [(name,) for name in [*DRUGS[:8], "Unstored", "W" * 201]],
        **_make_portal_tables(),
    }


def make_date_row(date_id, year, month):
    return date_id, f"{year}-{month:02d}", year, month, calendar.month_name[month]


def _make_warehouse_tables(rng):
    months = [
        (y, m) for y in (2021, 2022, 2024, 2025) for m in range(1, 13) if (y + m) % 7
    ]
    date_ids = rng.sample(range(1, 500), len(months))
    dates = [make_date_row(date_id, *month) for date_id, month in zip(date_ids, months)]
    regions = [(3 * i + 2, name) for i, name in enumerate([*REGIONS, "Unused"])]
    drugs = [(40 - i, name) for i, name in enumerate([*DRUGS, "Zed"])]

    facts = []
    dims_with_orphans = (
        [*dates, make_date_row(999, 2021, 1)],
        [*regions[:-1], (998, "?")],
    )
    for (date_id, _, year, month, _), (region_id, region) in itertools.product(
        *dims_with_orphans
    ):
        skip_by_region = {
            "Early": year > 2022,
            "Late": year < 2024,
            "Once": (year, month) != (2025, 3),
        }
        if skip_by_region.get(region):
            continue
        tied_measures = rng.choice([2, 4, 8]), Decimal(rng.randrange(1, 50)) / 4
        for drug_id, drug in [*drugs, (997, "?")]:
            items = rng.choice([0, 1, 2, 4, 8, 16, -1])
            nic = Decimal(rng.randrange(-5, 99)) / 4
            if drug.startswith("Twin"):
                items, nic = tied_measures
            elif drug != DRUG and rng.random() < 0.6:
                continue
            items = (
                0 if drug == "Void" or (region == "Early" and year == 2021) else items
            )
            nic = Decimal(0) if drug == "Free" else nic
            facts.append((date_id, region_id, drug_id, items, nic))
    facts.append((996, 2, 995, 2**31, Decimal(10**10)))
    prescriptions = [(5 * i + 1, *fact) for i, fact in enumerate(facts)]
    return {
        "dates": dates,
        "regions": regions,
        "drugs": drugs,
        "prescriptions": prescriptions,
    }


def _make_forecast_rows(rng):
    rows = []
    for region_id, year, month in itertools.product(
        [2, 5, 8, 11, 777], [2024, 2025, 2026], [1, 7]
    ):
        is_future = region_id == 8 or (year == 2026 and region_id != 11)
        actuals = [
            None if is_future else rng.choice([None, 0, -4, 8, 8, 400]),
            (
                None
                if is_future
                else rng.choice([None, Decimal(0), Decimal(-8), Decimal("16.00")])
            ),
            None if is_future else Decimal("2.5"),
        ]
        forecast_values = [
            Decimal(rng.randrange(-3, 40)) / 2 * (region_id != 777) for _ in range(9)
        ]
        key = region_id, f"{year}-{month:02d}"
        rows.append((2 * len(rows) + 1, *key, *actuals, *forecast_values, is_future))
    return rows


def _make_prescribing_rows(rng):
    months = [
        f"{year}{month:02d}" for year in range(2021, 2027) for month in (1, 2, 5, 9, 12)
    ]
    months += ["202113", "202100", "2021-03", "202101\n", " 202101", "", None, "201912"]
    regions = [
        *RAW_REGIONS,
        RAW_REGIONS[0],
        "north velmark\t",
        " ",
        "ÎLE SUD",
        "île sud",
        None,
    ]
    regions += ["ULM'S-END", "2ND  WARD (EAST)"]
    regions += [f"{chr(0xA0)}KESTRANE{chr(0x3000)}", "L" + "O" * 120]
    drugs = [DRUG] * 4 + [
        *DRUGS,
        f" {DRUG}",
        DRUG.upper(),
        "Unstored",
        "W" * 201,
        "",
        None,
    ]
    rows = [
        (
            rng.choice(months),
            rng.choice(regions),
            rng.choice(drugs),
            rng.choice([None, 0, -2, 1, 2, 2, 4, 8, 16]),
            rng.choice(
                [None, *(Decimal(n) / 200 for n in rng.sample(range(-99, 999), 9))]
            ),
            rng.choice([None, "", "P1", "P2"]),
            START_TIME + timedelta(days=rng.randrange(2000)),
        )
        for _ in range(2500)
    ]
    return rows + rows[:100]


def _make_portal_tables():
    site = "a.example"
    index_path = "/dataset/monthly-costs"
    base_url = f"https://{site}"
    titles = {
        "old": "PCA - Dec 2020",
        "jan": "PCA &#8211; Jan&nbsp;2021",
        "jan2": "PCA - Jan 2021 (revised)",
        "feb": "<b>PCA</b>\n Feb\n 2021",
        "mar/": "PCA - Mar 2021",
        "apr": "PCA - Apr 2021",
        "may": "PCA - May 2021",
        "jun": "PCA - June 2021",
        "jul": "PCA - Jul 2021",
        "aug": "PCA - Aug 2021",
        "sep": "PCA - Sep 2021",
    }
    listing_html = "".join(
        f"<li><a href='{index_path}/resource/{k}'>{t}</a></li>"
        for k, t in titles.items()
    )
    valid_csv = f'{CSV_HEADER}\r\n202102,"KESTRANE",Alpha,2.5,1.005\r\n202102,kestrane ,Alpha,1.2,£3\r\n'
    pages = [
        (
            index_path,
            200,
            f"<!-- <a href='/resource/x'>PCA Oct 2021</a> -->{listing_html}",
        ),
        (f"{index_path}/resource/jan", 200, '<a href="/files/jan.csv">x</a>'),
        (
            f"{index_path}/resource/feb",
            302,
            '<a href="a.CSV">x</a><a href="../files/feb.csv">x</a>',
        ),
        (
            f"{index_path}/resource/apr",
            200,
            '<a href="/Download-help">?</a><a href="/a.csv">x</a>',
        ),
        (f"{index_path}/resource/may", 500, '<a href="/files/feb.csv">x</a>'),
        (f"{index_path}/resource/may/download", 200, None),
        (f"{index_path}/resource/jul/download", None, None),
        (f"{index_path}/resource/aug/download", 404, "gone"),
        ("/files/feb.csv", 200, valid_csv),
        ("/Download-help", 200, "<p>Help</p>"),
    ]
    responses = [
        (base_url + path, site, START_TIME, status, body)
        for path, status, body in pages
    ]
    responses.append(
        (
            f"https://down.example{index_path}",
            "down.example",
            START_TIME,
            503,
            listing_html,
        )
    )

    contents = {
        "PCA_202101.csv": (
            f"{chr(0xFEFF)}{CSV_HEADER}\n\n202101,NORTH VELMARK,{DRUG},3,4.505\n{CSV_HEADER}\n"
        ),
        "PCA_202101 (1).csv": f"{CSV_HEADER}\n202101,NORTH VELMARK,{DRUG},30,45\n202101,NA,Beta,1,1",
        "PCA_202102.csv": f"{CSV_HEADER}\n202102,LEFTOVER,Alpha,1,1\n2021",
        "PCA_202107.csv": 'NIC,"ITEMS",ITEMS,NOTE\n1.0,2,3,"two\r\nlines, ""quoted"""\n',
        "PCA_202109.csv": "",
        "PCA_202110.csv": f'{CSV_HEADER}\n202110,"OPEN,Alpha,1,1\n',
        "PCA_202111.csv": f"{CSV_HEADER}\n202111,A,Alpha,1,1,extra\n",
        "PCA_202112.csv": f'{CSV_HEADER}\n202112,"  ",Beta,-1.9,-0.125\n202112,"A\r\nB",Beta,+1,0\n',
        "PCA_202201.CSV": valid_csv,
        "notes.csv": "a,b\n1,2\n",
    }
    files = [(site, name, START_TIME, content) for name, content in contents.items()]
    files.append(
        (
            "b.example",
            "PCA_202101.csv",
            START_TIME - timedelta(1),
            contents["PCA_202101.csv"],
        )
    )

    attempts = [
        ("202101", "success", 10, 0),
        ("202101", "success", len(contents["PCA_202101.csv"].encode()), 1),
        ("202101", "success", None, 1),
        ("202101", "failed", None, 2),
        ("202102", "failed", None, 0),
        ("202102", "failed", None, 0),
        ("202104", "success", 5, 0),
        ("202107", "Success", 5, 0),
        ("202108", "failed", None, 0),
        ("202109", "success", None, 0),
        ("../x", "failed", None, 0),
    ]
    download_log = [
        (
            START_TIME + timedelta(day),
            site,
            month,
            f"PCA_{month}.csv",
            base_url,
            size,
            status,
            None,
        )
        for month, status, size, day in attempts
    ]
    return {
        "portal_responses": responses,
        "landed_files": files,
        "download_log": download_log,
    }
