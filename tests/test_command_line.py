"""Tests for listing and running queries from the command line."""

import pytest

from rxmill import cli
from tests.helpers import to_multiset, fetch_sql_rows


def run_and_read_output(spark, tmp_path, *command):
    cli.main([*command, f"--save={tmp_path}", "--format=parquet"])
    return spark.read.parquet(str(tmp_path)).collect()


def test_list_command_prints_queries(capsys):
    cli.main(["list"])
    assert "annual_summary " in capsys.readouterr().out


def test_parameter_types_are_preserved(spark, awkward, tmp_path):
    command = ["query", "seasonality_matrix", f"--data={awkward}", "--set=years=[2022]"]
    assert list(run_and_read_output(spark, tmp_path, *command)[0].asDict())[2:] == [
        "items_2022"
    ]
    command = [
        "query",
        "region_cost_change_table",
        f"--data={awkward}",
        "--set=years=[2030]",
    ]
    assert list(run_and_read_output(spark, tmp_path, *command)[0].asDict())[1:-1] == [
        "cost_2030"
    ]
    command = ["query", "drug_annual_trend", f"--data={awkward}", "--set=drug=5"]
    assert run_and_read_output(spark, tmp_path, *command) == []


@pytest.mark.usefixtures("spark")
def test_unknown_parameter_error_lists_valid_parameters(awkward):
    with pytest.raises(SystemExit, match="count"):
        cli.main(["query", "top_drugs_by_cost", f"--data={awkward}", "--set=k=3"])


def test_sql_command_queries_warehouse_tables(spark, awkward, tmp_path):
    statement = (
        "SELECT year, nic FROM prescriptions JOIN dates USING (date_id) WHERE items > 8"
    )
    rows = run_and_read_output(
        spark, tmp_path, "sql", statement, f"--warehouse={awkward}"
    )
    assert to_multiset(rows) == to_multiset(fetch_sql_rows(awkward, statement))
