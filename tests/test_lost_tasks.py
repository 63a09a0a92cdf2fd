"""Tests that rows and counts stay exact when every task fails midway once, as on executor loss."""

from rxmill.jobs import collect, combine, load, stage
from rxmill.operators import totals
from rxmill.plans.inputs import resume_landing_zone
from rxmill.schemas import LINE_COLUMNS
from rxmill.sources.outputs import Output
from rxmill.sources.tables import read_tables
from rxmill.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import to_multiset, records


def test_task_retries_do_not_drop_or_duplicate_rows_end_to_end(
    spark, small, tmp_path, deaths
):
    responses_df, substances_df = read_tables(
        spark, small, "portal_responses", "substance_list"
    )
    landing_zone = resume_landing_zone(spark, small, str(tmp_path / "landing"))
    combined, staged = (Output(str(tmp_path / name)) for name in ("combined", "staged"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    outcomes = collect.collect(responses_df, landing_zone)
    combine_report = combine.combine(
        collect.get_collected_files(landing_zone, outcomes), combined
    )
    stage_report = stage.stage(
        combine.read_combined(spark, combined), substances_df, staged
    )
    load_report = load.load(warehouse, staged)
    assert len(list(deaths.iterdir())) >= 10

    downloads = list(brute_force.expected_downloads(small))
    contents = [content for *_, content in downloads if content is not None]
    expected = brute_force.staged(contents, brute_force.read_listed_substances(small))
    facts_df = totals.named(warehouse.read("prescriptions"), *warehouse.dimensions())
    assert to_multiset(facts_df.select(*LINE_COLUMNS)) == to_multiset(
        (*key, *values) for key, values in expected.items()
    )
    assert len(to_multiset(facts_df.select("prescription_id"))) == len(expected)
    assert (
        stage_report.rows_staged
        == load_report.inserted["prescriptions"]
        == len(expected)
    )
    line_count = sum(len(brute_force.parse_file(content)[1]) for content in contents)
    assert combine_report.rows_combined == stage_report.rows_loaded == line_count
    attempt_count = sum(outcome != "skipped" for *_, outcome, _ in downloads)
    assert (
        landing_zone.log.read().count()
        == len(records(small, "download_log")) + attempt_count
    )
