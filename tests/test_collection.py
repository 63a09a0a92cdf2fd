"""Tests for file collection: outcomes against a pure Python reference, and landing zone state."""

from collections import Counter
from datetime import datetime

import pytest

from rxmill.jobs.collect import collect, get_collected_files
from rxmill.plans import ingestion
from rxmill.plans.inputs import resume_landing_zone
from rxmill.sources.landing import LandingZone
from rxmill.sources.tables import ParquetTable, read_table
from tests import brute_force
from tests.helpers import to_multiset, make_df, records


def test_outcomes(spark, folder):
    outcomes = ingestion.collect_monthly_files(spark, folder).collect()
    expected = [
        (*fields, outcome, len(content.encode()) if outcome == "success" else None)
        for *fields, outcome, content in brute_force.expected_downloads(folder)
    ]
    assert to_multiset(row[:-1] for row in outcomes) == to_multiset(expected)
    assert all(bool(row.error_message) == (row.outcome == "failed") for row in outcomes)


def test_pending_downloads(spark, folder):
    log = records(folder, "download_log")
    files = brute_force.read_landed_files(folder)
    expected = []
    for site, month, filename, _, outcome, _ in brute_force.expected_downloads(folder):
        attempts = [
            row["status"]
            for row in log
            if (row["site"], row["year_month"]) == (site, month)
        ]
        reason = (
            "file_missing"
            if "success" in attempts
            else "only_failed" if attempts else "never_tried"
        )
        if outcome != "skipped":
            expected.append(
                (
                    site,
                    month,
                    filename,
                    (site, filename) in files,
                    len(attempts),
                    reason,
                )
            )
    assert to_multiset(ingestion.pending_downloads(spark, folder)) == to_multiset(
        expected
    )


def test_ingest_summary(spark, folder):
    downloads = list(brute_force.expected_downloads(folder))
    expected = []
    for site in {row["site"] for row in records(folder, "portal_responses")}:
        contents = [download[-1] for download in downloads if download[0] == site]
        saved = [
            brute_force.parse_file(content)
            for content in contents
            if content is not None
        ]
        readable = [rows for status, rows, _ in saved if status == "read"]
        counts = len(contents), len(saved), len(contents) - len(saved)
        expected.append(
            (
                site,
                *counts,
                len(readable),
                len(saved) - len(readable),
                sum(map(len, readable)),
            )
        )
    assert to_multiset(ingestion.ingest_summary(spark, folder)) == to_multiset(expected)


def test_rerun_skips_successes_and_retries_failures(spark, awkward, tmp_path):
    first_run = ingestion.collect_monthly_files(
        spark, awkward, target=str(tmp_path)
    ).collect()
    mtimes = {path: path.stat().st_mtime_ns for path in (tmp_path / "raw").glob("*/*")}
    second_run = ingestion.collect_monthly_files(
        spark, awkward, target=str(tmp_path)
    ).collect()

    rerun_outcomes = {"success": "skipped", "skipped": "skipped", "failed": "failed"}
    assert {row.outcome for row in first_run} == set(rerun_outcomes)
    assert {(r.year_month, r.outcome) for r in second_run} == {
        (r.year_month, rerun_outcomes[r.outcome]) for r in first_run
    }
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "raw").glob("*/*")
    } == mtimes

    log = to_multiset(LandingZone(spark, str(tmp_path)).log.read())
    initial_log = to_multiset(row.values() for row in records(awkward, "download_log"))
    attempts = [
        (row.year_month, row.outcome)
        for row in first_run + second_run
        if row.outcome != "skipped"
    ]
    assert not initial_log - log
    assert Counter(
        (row[2], row[6]) for row in (log - initial_log).elements()
    ) == Counter(attempts)


def test_response_bodies_are_saved_unchanged_and_overwrite_partial_files(
    spark, awkward, tmp_path
):
    target = tmp_path / "landing zone"
    partial_file = target / "raw" / "a.example" / "PCA_202102.csv"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("cut o")
    zone = resume_landing_zone(spark, awkward, str(target))
    outcomes_df = collect(read_table(spark, awkward, "portal_responses"), zone)

    downloads = list(brute_force.expected_downloads(awkward))
    fetched = {
        name: body.encode()
        for *_, name, _, outcome, body in downloads
        if outcome == "success"
    }
    assert partial_file.name in fetched
    assert {
        path.name: path.read_bytes() for path in partial_file.parent.iterdir()
    } == fetched
    expected_files = [
        (site, name, body)
        for site, _, name, _, _, body in downloads
        if body is not None
    ]
    assert to_multiset(get_collected_files(zone, outcomes_df)) == to_multiset(
        (*file, False) for file in expected_files
    )


def test_rerun_recovers_from_crash_before_logging(
    spark, awkward, tmp_path, monkeypatch
):
    responses_df = read_table(spark, awkward, "portal_responses")
    zone = LandingZone(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetTable, "append", lambda *_: 1 / 0)
        collect(responses_df, zone)
    assert zone.log.read().isEmpty()
    outcomes_df = collect(responses_df, zone)
    saved_df = outcomes_df.filter("outcome = 'success'").select("site", "filename")
    assert to_multiset(zone.names()) == to_multiset(saved_df)
    assert zone.log.read().count() == outcomes_df.count()


def test_collected_files_exclude_orphaned_files(spark, empty, tmp_path):
    (tmp_path / "raw" / "a.example").mkdir(parents=True)
    (tmp_path / "raw" / "a.example" / "PCA_202101.csv").write_text("ITEMS\n1\n")
    zone = LandingZone(spark, str(tmp_path))
    outcomes_df = collect(read_table(spark, empty, "portal_responses"), zone)
    assert get_collected_files(zone, outcomes_df).collect() == []


def test_write_failure_does_not_affect_other_files(spark, tmp_path):
    rows = []
    index_html = "<a href=/resource/r>PCA - Jan 2021</a>"
    for site in ("fine", "blocked", "../outside"):
        index_url = f"https://{site}/dataset/monthly-costs"
        rows.append((index_url, site, datetime(2026, 1, 1), 200, index_html))
        rows.append(
            (
                f"{index_url}/resource/r/download",
                site,
                datetime(2026, 1, 1),
                200,
                "ITEMS\n1\n",
            )
        )
    (tmp_path / "raw" / "blocked" / "PCA_202101.csv" / "in the way").mkdir(parents=True)

    outcomes_df = collect(
        make_df(spark, "portal_responses", rows), LandingZone(spark, str(tmp_path))
    )
    outcome_by_site = dict(outcomes_df.select("site", "outcome").collect())
    assert outcome_by_site == {
        "fine": "success",
        "blocked": "failed",
        "../outside": "failed",
    }
    assert not (tmp_path / "outside").exists()
