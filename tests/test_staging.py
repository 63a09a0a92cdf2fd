"""Test cleaning and aggregation of prescribing rows from typed tables, CSV extracts and raw files."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxmill.jobs.combine import read_combined
from rxmill.jobs.stage import StagingReport, stage, stage_files
from rxmill.operators import exploration, staging
from rxmill.plans import ingestion
from rxmill.plans.inputs import read_extract
from rxmill.schemas import STAGED_SCHEMA
from rxmill.sources.outputs import FORMATS, Output
from rxmill.sources.tables import read_tables
from tests import brute_force
from tests.helpers import to_multiset

# Synthetic test data with one row per staging rule.
SAMPLE_CSV = """NIC,YEAR_MONTH,REGION_NAME,BNF_CHEMICAL_SUBSTANCE,ITEMS
20.004,202101,NORTH WEST,Doxepin,10
10.004,202101,\tnorth west ,Doxepin ,5.9
0.125,202101,NORTH-EAST,Doxepin,1
1.00,202101,LONDON,doxepin,1
1.00,202101,LONDON,Paracetamol,1
1.00,202101,LONDON,Doxepin,
1.00,202101,NA,Doxepin,1
1.00,202102,  ,Doxepin,-1.5
4.00,202102,LONDON,Doxepin,0
1.00,202113,LONDON,Doxepin,1
£3.10,202102,LONDON,Doxepin,1
"""


@pytest.fixture
def lines(spark, tmp_path):
    (tmp_path / "combined.csv").write_text(SAMPLE_CSV, encoding="utf-8")
    return read_combined(spark, Output(str(tmp_path / "combined.csv"), "csv"))


@pytest.mark.parametrize("file_format", FORMATS)
def test_stages_csv_extract_and_reports_row_counts(spark, lines, tmp_path, file_format):
    output = Output(str(tmp_path / "staged"), file_format)
    stage(lines, ["Paracetamol"], output)
    report = stage(lines, ["Doxepin", "Doxepin"], output)
    assert to_multiset(output.read(spark, STAGED_SCHEMA)) == to_multiset(
        [
            (2021, "2021-01", "North West", "Doxepin", 15, Decimal("30.01")),
            (2021, "2021-01", "North-East", "Doxepin", 1, Decimal("0.12")),
            (2021, "2021-02", "", "Doxepin", -1, Decimal("1.00")),
            (2021, "2021-02", "London", "Doxepin", 0, Decimal("4.00")),
        ]
    )
    dropped = {"incomplete": 2, "bad_number": 1, "bad_month": 1}
    assert report == StagingReport(11, dropped, 2, 5, 4, files_skipped={})


def test_exploration_does_not_normalize_names(lines):
    summary = exploration.summary(exploration.prepare_study_lines(lines, ["Doxepin"]))
    assert to_multiset(
        summary.select("year_month", "region_name", "items", "cost")
    ) == to_multiset(
        [
            ("2021-01", "NORTH WEST", 10, Decimal("20.004")),
            ("2021-01", "NORTH-EAST", 1, Decimal("0.125")),
            ("2021-01", "LONDON", 0, 1),
            ("2021-02", "  ", -1, 1),
            ("2021-02", "LONDON", 1, 4),
        ]
    )


def test_missing_extract_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_combined(spark, Output(str(tmp_path / "nowhere"), "csv"))


def test_partial_output_of_failed_stage_is_treated_as_missing(spark, tmp_path):
    output = Output(str(tmp_path / "staged"))
    with pytest.raises(Exception, match="stopped on purpose"):
        output.write(
            spark.range(1).select(F.raise_error("stopped on purpose").cast("int"))
        )
    with pytest.raises(FileNotFoundError):
        output.read(spark, STAGED_SCHEMA)
    output.write(spark.range(1))
    assert output.exists(spark)


@pytest.mark.parametrize("name", ["", "combined.csv"], ids=["its folder", "the input"])
def test_wrong_output_path_does_not_overwrite_input(lines, tmp_path, name):
    with pytest.raises(FileExistsError):
        stage(lines, ["Doxepin"], Output(str(tmp_path / name)))
    assert (tmp_path / "combined.csv").read_text(encoding="utf-8") == SAMPLE_CSV


def test_rejects_csv_with_swapped_columns(spark, tmp_path):
    swapped_csv = "year,year_month,region_name,bnf_chemical_substance,nic,items\n2021,2021-01,R,A,1,2\n"
    (tmp_path / "staged.csv").write_text(swapped_csv)
    with pytest.raises(Exception, match="header does not conform"):
        Output(str(tmp_path / "staged.csv"), "csv").read(spark, STAGED_SCHEMA).collect()


def test_staging_landed_files(spark, folder):
    contents = [
        c
        for (_, name), c in brute_force.read_landed_files(folder).items()
        if name.endswith(".csv")
    ]
    sums = brute_force.staged(contents, brute_force.read_listed_substances(folder))
    expected = [(int(key[0][:4]), *key, *values) for key, values in sums.items()]
    assert to_multiset(ingestion.stage_landed_files(spark, folder)) == to_multiset(
        expected
    )


def test_skipped_files_and_dropped_records_are_reported_by_reason(
    spark, awkward, tmp_path
):
    tables = read_tables(spark, awkward, "landed_files", "substance_list")
    report = stage_files(*tables, Output(str(tmp_path / "staged")))
    assert report.files_skipped == {"unreadable": 2, "empty": 1, "no_columns": 1}
    assert report.rows_dropped == {"incomplete": 3, "bad_number": 2, "bad_month": 0}
    assert (report.rows_loaded, report.rows_retained, report.rows_staged) == (11, 6, 4)


def test_staging_ignores_row_order_and_region_whitespace_and_case(spark, awkward):
    lines, substances = read_extract(spark, awkward)
    perturbed_df = lines.repartition(5, "nic").withColumn(
        "region_name", F.concat(F.lit("\t"), F.lower("region_name"), F.lit(chr(0x2003)))
    )
    assert to_multiset(staging.stage(perturbed_df, substances)) == to_multiset(
        staging.stage(lines, substances)
    )
