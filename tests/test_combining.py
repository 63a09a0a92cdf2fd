"""Tests for auditing and combining CSV files. All malformed file contents are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rxmill.jobs.combine import combine
from rxmill.jobs.stage import stage_files
from rxmill.operators import combining
from rxmill.plans import ingestion
from rxmill.schemas import COMBINED_SCHEMA
from rxmill.sources import landing
from rxmill.sources.outputs import Output
from tests import brute_force
from tests.awkward_tables import CSV_HEADER
from tests.helpers import to_multiset, make_df


def make_landed_files_df(spark, contents):
    rows = [(*key, datetime(2026, 1, 1), content) for key, content in contents.items()]
    return make_df(spark, "landed_files", rows)


def expected_audit(contents):
    for (site, name), content in contents.items():
        if name.endswith(".csv"):
            status, rows, missing_columns = brute_force.parse_file(content)
            period = name.replace("PCA_", "").replace(".csv", "")
            row_count = len(rows) if status == "read" else None
            yield site, name, period, len(
                content.encode()
            ), status, row_count, missing_columns


def expected_rows(contents):
    csv_files = {
        key: content for key, content in contents.items() if key[1].endswith(".csv")
    }
    return [
        (*key, *row)
        for key, c in csv_files.items()
        for row in brute_force.parse_file(c)[1]
    ]


def test_audit(spark, folder):
    expected = expected_audit(brute_force.read_landed_files(folder))
    assert to_multiset(ingestion.landed_file_audit(spark, folder)) == to_multiset(
        expected
    )


def test_combined_extract(spark, folder):
    expected = expected_rows(brute_force.read_landed_files(folder))
    assert to_multiset(ingestion.combine_monthly_files(spark, folder)) == to_multiset(
        expected
    )


def make_fuzzed_files(num_files, max_tokens):
    rng, bom = random.Random(3), chr(0xFEFF)
    headers = [
        "",
        bom,
        CSV_HEADER + "\n",
        f'{bom}\r\n"NIC",x,ITEMS,NIC,REGION_NAME\r\n',
        "a,b\n",
    ]
    tokens = [",", ",", '"', '"', '""', "\n", "\r\n", "\r"]
    tokens += ["a", " ", "é", "NA", "\\", "#", "ITEMS"]
    return {
        ("s", f"{i}.csv"): rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randrange(max_tokens)))
        for i in range(num_files)
    }


def write_files(folder, contents):
    for (site, name), content in contents.items():
        (folder / site).mkdir(parents=True, exist_ok=True)
        (folder / site / name).write_bytes(content.encode())
    return str(folder)


def test_fuzzed_files_match_reference_parser(spark, tmp_path):
    contents = make_fuzzed_files(4000, 14)
    files_df = make_landed_files_df(spark, contents)
    output = Output(str(tmp_path / "combined"), "csv")
    assert to_multiset(combining.audit_files(files_df)) == to_multiset(
        expected_audit(contents)
    )
    assert to_multiset(combining.combine_files(files_df)) == to_multiset(
        expected_rows(contents)
    )
    combine(files_df, output)
    assert to_multiset(output.read(spark, COMBINED_SCHEMA)) == to_multiset(
        expected_rows(contents)
    )


def test_malformed_last_record_invalidates_long_file(spark):
    body = (
        CSV_HEADER
        + '\n202101,"'
        + 'x""\n' * 200_000
        + '",A,1,2'
        + "\n202101,R,A,1,2" * 200_000
    )
    files_df = make_landed_files_df(
        spark, {("s", "whole.csv"): body, ("s", "spoilt.csv"): body + ",3"}
    )
    audit_df = combining.audit_files(files_df).select("filename", "status", "row_count")
    assert to_multiset(audit_df) == to_multiset(
        [("whole.csv", "read", 200_001), ("spoilt.csv", "unreadable", None)]
    )
    assert combining.combine_files(files_df).count() == 200_001


def test_landing_directory_matches_landed_files_table(spark, awkward, tmp_path):
    contents = brute_force.read_landed_files(awkward) | {
        ("", "loose.csv"): f"{CSV_HEADER}\n202101,R,A,1,2\n"
    }
    write_files(tmp_path / "raw", contents)
    (tmp_path / "raw" / "latin.csv").write_bytes(
        f"{CSV_HEADER}\n202101,CÔTE,A,1,2".encode("latin-1")
    )

    files_df = landing.read_landing_dir(spark, str(tmp_path / "raw"))
    audit = [
        *expected_audit(contents),
        ("", "latin.csv", "latin", 73, "unreadable", None, None),
    ]
    assert to_multiset(combining.audit_files(files_df)) == to_multiset(audit)

    output = Output(str(tmp_path / "combined"), "csv")
    report = combine(files_df, output)
    assert to_multiset(output.read(spark, COMBINED_SCHEMA)) == to_multiset(
        expected_rows(contents)
    )
    assert report.files_read == sum(row[4] == "read" for row in audit)
    assert report.files_failed == len(audit) - report.files_read
    assert report.files_missing_columns == 1
    assert report.lacking == dict.fromkeys(brute_force.COLUMNS[:3], 1)
    assert report.rows_combined == len(expected_rows(contents))
    assert to_multiset(report.problems) == to_multiset(
        row for row in audit if row[6] != ""
    )


@pytest.mark.parametrize("piece_bytes", [3, 25])
def test_chunked_reads_match_whole_file_reads(spark, tmp_path, piece_bytes):
    bom = chr(0xFEFF)
    contents = make_fuzzed_files(1500, 60) | {
        ("s", "marks.csv"): f'{bom}{bom}NIC,ITEMS\r\r\n{bom}"a,1\n' + "b,2\n" * 9,
        ("s", "tall.csv"): f'{bom}"a\nb",ITEMS\n' + '",\n",1\n' * 9,
    }
    files_df = landing.read_landing_dir(
        spark, write_files(tmp_path / "raw", contents), piece_bytes
    )
    assert files_df.filter("continues").count() > len(contents) / 10
    audit = list(expected_audit(contents))
    assert to_multiset(combining.audit_files(files_df)) == to_multiset(audit)

    output = Output(str(tmp_path / "combined"))
    report = combine(files_df, output)
    assert to_multiset(output.read(spark, COMBINED_SCHEMA)) == to_multiset(
        expected_rows(contents)
    )
    assert {"read": report.files_read, **report.skipped_as} == Counter(
        row[4] for row in audit
    )
    stage_report = stage_files(files_df, ["a"], Output(str(tmp_path / "staged")))
    assert (stage_report.rows_loaded, stage_report.files_skipped) == (
        report.rows_combined,
        report.skipped_as,
    )


def test_large_file_is_split_across_partitions_and_validated_as_a_whole(
    spark, tmp_path
):
    body = CSV_HEADER + '\n202101,"Two\nlines",A,1,2' * 20_000
    suffixes = {"sound": "", "long": ",3", "open": '\n"', "latin": ""}
    raw_dir = write_files(
        tmp_path,
        {("", f"{name}.csv"): body + suffix for name, suffix in suffixes.items()},
    )
    (tmp_path / "latin.csv").write_bytes(f"{body}\nÔ".encode("latin-1"))

    files_df = landing.read_landing_dir(spark, raw_dir, piece_bytes=5_001)
    partition_ids, chunk_lengths = (
        files_df.select(F.spark_partition_id(), F.length("content")).toArrow().columns
    )
    assert (
        len(partition_ids.unique()) > 1
        and max(chunk_lengths.drop_null().to_pylist()) < len(body) / 5
    )
    audit_df = combining.audit_files(files_df).select("period", "row_count")
    assert dict(audit_df.collect()) == dict.fromkeys(suffixes) | {"sound": 20_000}


def test_output_is_overwritten_unless_all_files_are_invalid(spark, tmp_path):
    output = Output(str(tmp_path / "combined"), "csv")
    invalid_df = make_landed_files_df(spark, {("s", "empty.csv"): ""})
    assert combine(invalid_df, output).files_failed == 1
    assert not output.exists(spark)
    for items in ("1", "2"):
        combine(
            make_landed_files_df(spark, {("s", "a.csv"): f"ITEMS\n{items}"}), output
        )
    combine(invalid_df, output)
    assert to_multiset(
        output.read(spark, COMBINED_SCHEMA).select("items")
    ) == to_multiset([("2",)])


def test_files_are_read_once_with_or_without_existing_output(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = make_landed_files_df(
        spark, {("s", f"{i}.csv"): "ITEMS\n1" for i in range(5)}
    )
    for run in (1, 2):
        combine(
            files_df.mapInArrow(count_reads, files_df.schema),
            Output(str(tmp_path / "combined")),
        )
        assert read_count.value == 5 * run


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.read_landing_dir(spark, str(tmp_path / "nowhere"))
