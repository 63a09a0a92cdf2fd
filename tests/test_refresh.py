"""End-to-end CLI tests from portal pages to warehouse, run as one job and stage by stage."""

import calendar

import pytest

from rxmill import cli
from rxmill.jobs import forecast, refresh
from rxmill.operators import totals
from rxmill.plans.defaults import DRUG, RAW_REGION
from rxmill.schemas import LINE_COLUMNS, NATIONAL_REGION_ID
from rxmill.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import to_multiset, records, write_data_dir


def expected_facts(folder):
    contents = [
        download[-1]
        for download in brute_force.expected_downloads(folder)
        if download[-1] is not None
    ]
    sums = brute_force.staged(contents, brute_force.read_listed_substances(folder))
    return to_multiset(
        (
            int(month[:4]),
            month,
            calendar.month_name[int(month[5:])],
            region,
            drug,
            *values,
        )
        for (month, region, drug), values in sums.items()
    )


def read_stored_facts(spark, folder):
    warehouse = Warehouse(spark, str(folder))
    facts = totals.named(warehouse.read("prescriptions"), *warehouse.dimensions())
    return to_multiset(
        facts.select("year", "year_month", "month_name", *LINE_COLUMNS[1:])
    )


def make_pages_only_dir(folder, path):
    """Create a data directory with only portal responses and the substance list (no downloads)."""
    tables = ("portal_responses", "substance_list")
    rows = {name: [row.values() for row in records(folder, name)] for name in tables}
    return write_data_dir(path, **rows)


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([*command.split(), *flags])


def test_refresh_with_replace_overwrites_stale_national_forecast(
    spark, small, tmp_path
):
    data_dir = make_pages_only_dir(small, tmp_path / "data")
    first_month = min(expected_facts(data_dir))[1]
    stale_row = (1, NATIONAL_REGION_ID, first_month, None, None, None, *[1] * 9, True)
    warehouse = Warehouse(spark, str(tmp_path / "site" / "warehouse"))
    warehouse.copy_from(
        write_data_dir(tmp_path / "stale", forecasts=[stale_row]), ["forecasts"]
    )
    substances = f"{data_dir}/substance_list.parquet"
    run(
        "refresh --replace",
        data=data_dir,
        target=tmp_path / "site",
        substances=substances,
    )
    assert warehouse.read("forecasts").filter("is_forecast").count() == 12
    assert (
        warehouse.read("forecasts").filter("forecast_id = 1").first().actual_items > 1
    )


def test_stages_run_individually_from_cli(spark, sample, tmp_path, capsys):
    data_dir = make_pages_only_dir(sample, tmp_path / "data")
    substances = tmp_path / "substances.txt"
    substances.write_text(
        "\n".join(brute_force.read_listed_substances(data_dir)) + "\n\n",
        encoding="utf-8",
    )
    landing, combined, staged, national, regional, warehouse, refresh_dir = (
        tmp_path / name
        for name in (
            "landing",
            "combined",
            "staged",
            "national",
            "regional",
            "warehouse",
            "whole",
        )
    )

    run("collect", data=data_dir, landing=landing)
    run("audit", files=landing / "raw")
    run("combine", files=landing / "raw", out=combined)
    run("explore", combined=combined, substances=substances, save=tmp_path / "summary")
    run("stage", combined=combined, out=staged, substances=substances)
    run("forecast", staged=staged, out=national)
    run("load", staged=staged, forecast=national, warehouse=warehouse)
    run(
        "refresh",
        data=data_dir,
        target=refresh_dir,
        substances=f"{data_dir}/substance_list.parquet",
    )
    assert read_stored_facts(spark, warehouse) == expected_facts(data_dir)
    assert read_stored_facts(spark, refresh_dir / "warehouse") == expected_facts(
        data_dir
    )

    run("forecast-regions", warehouse=warehouse, out=regional)
    run("load-forecast --regional --replace", forecast=regional, warehouse=warehouse)
    with pytest.raises(SystemExit):
        run("export", warehouse=warehouse, out=tmp_path / "reports")
    run("export", warehouse=warehouse, out=tmp_path / "reports", drug=DRUG)
    filter_options = {"substances": substances, "drug": DRUG, "regions": RAW_REGION}
    run(
        "export-exploration",
        combined=combined,
        out=tmp_path / "exploration",
        **filter_options,
    )
    assert len(list((tmp_path / "exploration").glob("*/_SUCCESS"))) == 17
    run("dashboard", warehouse=warehouse, out=tmp_path / "dashboard")
    assert len(list((tmp_path / "reports").glob("*/_SUCCESS"))) == 22
    capsys.readouterr()
    run("query top_drugs_by_items", data=warehouse, set="count=2")
    assert capsys.readouterr().out.count("\n|") == 3

    items_in_2025 = sum(fact[5] for fact in expected_facts(data_dir) if fact[0] == 2025)
    for command in ("cards", "cards --by=month", "cards --by=drug"):
        run(
            command, dashboard=tmp_path / "dashboard", year=2025, save=tmp_path / "page"
        )
        card_rows = spark.read.csv(str(tmp_path / "page"), header=True).collect()
        assert sum(int(row.total_items) for row in card_rows) == items_in_2025 > 0
