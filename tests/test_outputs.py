"""Tests for reading stage outputs: completeness checks and parallel reads of large CSV files.

The malformed files are synthetic test data.
"""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxmill.schemas import STAGED_SCHEMA
from rxmill.sources import landing, large_csv
from rxmill.sources.outputs import FORMATS, Output
from tests.helpers import to_multiset, make_df

RNG = random.Random(1)
NAMES = [
    None,
    "",
    "\uffff",
    *("".join(RNG.choices('a é,"\n', k=8)) for _ in range(2000)),
]
ROWS = [
    (2021, "2021-01", name, "A", n or None, Decimal(n) / 4)
    for n, name in enumerate(NAMES)
]
CSV_HEADER = ",".join(STAGED_SCHEMA.names)


@pytest.fixture
def every_file_is_large(spark, monkeypatch):
    monkeypatch.setattr(large_csv, "LARGE_BYTES", 0)
    monkeypatch.setattr(landing, "PIECE_BYTES", 3000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)


@pytest.fixture
def one_file(spark, tmp_path):
    Output(str(tmp_path / "staged"), "csv").write(
        make_df(spark, STAGED_SCHEMA, ROWS).coalesce(1)
    )
    return next((tmp_path / "staged").glob("part-*"))


def test_csv_round_trip_preserves_strings(spark, one_file):
    assert to_multiset(
        Output(str(one_file), "csv").read(spark, STAGED_SCHEMA)
    ) == to_multiset(ROWS)


@pytest.mark.usefixtures("every_file_is_large")
def test_large_csv_with_quoted_newlines_is_read_in_parallel(spark, one_file):
    for path in (one_file, one_file.parent):
        df = Output(str(path), "csv").read(spark, STAGED_SCHEMA)
        assert to_multiset(df) == to_multiset(ROWS)
    assert len(to_multiset(df.select(F.spark_partition_id()))) == 4


@pytest.mark.usefixtures("every_file_is_large")
@pytest.mark.parametrize(
    ("header", "last", "complaint"),
    [
        (CSV_HEADER.replace("items,nic", "nic,items"), "", "header does not conform"),
        (CSV_HEADER, "2021,2021-01", "too short"),
        (CSV_HEADER, '2021,"open', "malformed"),
        (CSV_HEADER, "2021,2021-01,R,A,many,2", "CAST_INVALID_INPUT"),
    ],
)
def test_malformed_large_csv_raises(spark, tmp_path, header, last, complaint):
    (tmp_path / "staged.txt").write_text(
        header + "\n" + "2021,2021-01,R,A,1,2\n" * 500 + last
    )
    with pytest.raises(Exception, match=complaint):
        Output(str(tmp_path / "staged.txt"), "csv").read(spark, STAGED_SCHEMA).collect()


@pytest.mark.parametrize("file_format", FORMATS)
def test_rejects_part_files_without_success_marker(spark, tmp_path, file_format):
    output = Output(str(tmp_path / "staged"), file_format)
    output.write(make_df(spark, STAGED_SCHEMA, ROWS))
    (tmp_path / "staged" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="No whole input"):
        output.read(spark, STAGED_SCHEMA)


def test_reads_directory_of_externally_written_files(spark, tmp_path):
    (tmp_path / "january.csv").write_text(f"{CSV_HEADER}\n2021,2021-01,R,A,1,2\n")
    assert Output(str(tmp_path), "csv").read(spark, STAGED_SCHEMA).count() == 1
