"""Tests that exported exploration reports share scans and match their standalone queries."""

import pytest

from rxmill.jobs import export
from rxmill.plans import exploring, exploring_sql
from rxmill.schemas import LINE_COLUMNS, TEXT, build_schema
from tests.helpers import assert_matches_sql, to_multiset, make_df


def test_exported_reports_match_standalone_queries(spark, folder, tmp_path):
    report_sizes = exploring.exploration_report_export(
        spark, folder, str(tmp_path)
    ).collect()
    reports = {
        row.report: spark.read.parquet(str(tmp_path / row.report))
        for row in report_sizes
    }
    years = sorted({row.year for row in reports["exploration_summary"].collect()})
    assert len(reports) == 17
    for name, df in reports.items():
        if name.endswith("change_table"):
            expected_df = getattr(exploring, name)(spark, folder, years=years)
            assert (df.dtypes, to_multiset(df)) == (
                expected_df.dtypes,
                to_multiset(expected_df),
            )
        else:
            assert_matches_sql(df, folder, getattr(exploring_sql, name.upper()))


def test_reports_share_source_and_summary_scans(spark, small, monkeypatch):
    df_class, input_files = type(spark.range(1)), []
    original_write = df_class.write.fget

    def spy_write(df):
        input_files.append(" ".join(df.inputFiles()))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    exploring.exploration_report_export(spark, small)
    assert sum("prescribing_rows" in files for files in input_files) == 2
    assert sum("summary" in files for files in input_files) == 4


def test_csv_export_handles_string_columns_with_nulls_and_duplicates(spark, tmp_path):
    # Synthetic test data.
    rows = [
        ("202101", "N", "A", "2", "1.50"),
        ("202101", "N", "A", "2", "1.50"),
        ("202401", "", "A", "2.0", None),
        ("202113", None, "A", "10", "*"),
        (None, None, None, None, None),
    ]
    lines_df = make_df(spark, build_schema(**dict.fromkeys(LINE_COLUMNS, TEXT)), rows)
    config = export.Subjects("A", ["N"], 2024, 2021)
    reports = export.export_exploration(lines_df, ["A"], str(tmp_path), config, "csv")

    expected_summary = [
        (2021, "2021-01", "N", "A", 4, 3),
        (2024, "2024-01", "", "A", 2, 0),
    ]
    assert to_multiset(reports["exploration_summary"]) == to_multiset(expected_summary)
    expected_counts = [(5, 1, 3), (5, 2, 2), (5, 1, 1), (5, 1, 3), (5, 2, 2)]
    profiles = {row[0]: row[2:] for row in reports["profile_columns"].collect()}
    assert profiles == dict(zip(LINE_COLUMNS, expected_counts))
    stats = {row[0]: row[1:] for row in reports["profile_numeric"].collect()}
    assert stats["items"] == pytest.approx((4, 4, 4, 2, 2, 2, 4, 10))
    assert stats["cost"] == pytest.approx((2, 1.5, 0, *[1.5] * 5))
    assert stats["year"] == pytest.approx(
        (3, 2022, 3**0.5, 2021, 2021, 2021, 2022.5, 2024)
    )
