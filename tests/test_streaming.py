"""Test that streams match batch results regardless of micro-batch boundaries or failure points."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from rxmill import cli, schemas
from rxmill.operators import forecasting
from rxmill.plans import streams, streams_sql
from rxmill.sources import filesystem
from rxmill.sources.tables import stream_table
from rxmill.sources.warehouse import Warehouse
from rxmill.streaming import file_loads
from rxmill.streaming.running_totals import update_download_status
from tests import brute_force
from tests.awkward_tables import CSV_HEADER
from tests.helpers import make_arrow_table, assert_matches_sql, to_multiset, records

RUNNING_TOTAL_CASES = [
    (
        streams.stream_staged_totals,
        "prescribing_rows",
        streams_sql.STREAM_STAGED_TOTALS,
    ),
    (
        streams.stream_download_status,
        "download_log",
        streams_sql.STREAM_DOWNLOAD_STATUS,
    ),
]


class FileStreamSource:
    """Test data directory that feeds a stream by appending Parquet files to one table."""

    def __init__(self, path, source, table):
        self.folder, self.table = str(path), table
        self.files = path / f"{table}.parquet"
        self.files.mkdir(parents=True)
        shutil.copyfile(
            f"{source}/substance_list.parquet", path / "substance_list.parquet"
        )

    def deliver(self, rows):
        arrow_table = make_arrow_table(
            schemas.TABLE_SCHEMAS[self.table], [row.values() for row in rows]
        )
        pq.write_table(
            arrow_table, self.files / f"{len(list(self.files.iterdir()))}.parquet"
        )


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise InterruptedError

    return wrapper


def get_files_in_arrival_order(folder):
    files = records(folder, "landed_files")
    return sorted(
        files, key=lambda file: (file["landed_at"], file["site"], file["filename"])
    )


def expected_sequential_load(folder):
    facts = {}
    substances = brute_force.read_listed_substances(folder)
    for file in get_files_in_arrival_order(folder):
        if file["filename"].endswith(".csv"):
            for key, values in brute_force.staged(
                [file["content"]], substances
            ).items():
                facts.setdefault(key, (*key, *values, file["site"], file["filename"]))
    return to_multiset(facts.values())


@pytest.mark.parametrize(
    ("query", "table", "sql"), RUNNING_TOTAL_CASES, ids=["staged", "downloads"]
)
def test_totals_recover_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, query, table, sql
):
    rows = records(awkward, table)
    target = str(tmp_path / "target")
    random.Random(5).shuffle(rows)
    source = FileStreamSource(tmp_path / "inbox", awkward, table)
    source.deliver(rows[0::3])
    query(spark, source.folder, target)

    for batch, write_marker in (
        (rows[1::3], lambda *_: None),
        (rows[2::3], filesystem.touch),
    ):
        source.deliver(batch)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(filesystem, "touch", fail_after(write_marker))
            query(spark, source.folder, target)
        query(spark, source.folder, target)
    assert_matches_sql(query(spark, source.folder, target), awkward, sql)


def test_late_row_rewrites_only_its_month_partition(spark, awkward, tmp_path):
    rows = records(awkward, "download_log")
    source = FileStreamSource(tmp_path / "in", awkward, "download_log")
    table_dir = tmp_path / "target" / "table"
    for batch in (rows[1:], rows[:1]):
        files_before = set(table_dir.glob("*/*.parquet"))
        source.deliver(batch)
        log_stream = stream_table(
            spark, source.folder, "download_log", max_files_per_batch=1
        )
        status = update_download_status(log_stream, str(table_dir.parent))
    assert_matches_sql(status, awkward, streams_sql.STREAM_DOWNLOAD_STATUS)
    rewritten_partitions = {
        path.parent.name for path in files_before ^ set(table_dir.glob("*/*.parquet"))
    }
    assert rewritten_partitions == {f"month={rows[0]['year_month']}"}
    assert pq.read_table(table_dir).num_rows == status.count()


def test_new_file_with_old_modification_time_is_processed(spark, awkward, tmp_path):
    rows = records(awkward, "download_log")
    source = FileStreamSource(tmp_path / "in", awkward, "download_log")
    source.deliver(rows[1:])
    streams.stream_download_status(spark, source.folder, str(tmp_path / "target"))
    source.deliver(rows[:1])
    os.utime(source.files / "1.parquet", (10**9, 10**9))
    status = streams.stream_download_status(
        spark, source.folder, str(tmp_path / "target")
    )
    assert_matches_sql(status, awkward, streams_sql.STREAM_DOWNLOAD_STATUS)


def test_recovers_from_failure_during_partition_overwrite(
    spark, awkward, tmp_path, monkeypatch
):
    rows = records(awkward, "download_log")
    source = FileStreamSource(tmp_path / "in", awkward, "download_log")
    target = str(tmp_path / "target")
    original_write = DataFrameWriter.parquet
    source.deliver(rows[0::2])
    streams.stream_download_status(spark, source.folder, target)

    def corrupt_partition_and_fail(writer, path, **options):
        original_write(writer, path, **options)
        for part_file in Path(path).glob("month=202101/*.parquet"):
            part_file.write_bytes(b"")
            raise InterruptedError

    source.deliver(rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", corrupt_partition_and_fail)
        streams.stream_download_status(spark, source.folder, target)
    status = streams.stream_download_status(spark, source.folder, target)
    assert_matches_sql(status, awkward, streams_sql.STREAM_DOWNLOAD_STATUS)


def test_single_batch_matches_sequential_load(spark, folder):
    assert to_multiset(
        streams.stream_landed_files_load(spark, folder)
    ) == expected_sequential_load(folder)


def test_incremental_runs_with_replay_match_sequential_load(
    spark, small, tmp_path, monkeypatch
):
    files = get_files_in_arrival_order(small)
    target = str(tmp_path / "target")
    source = FileStreamSource(tmp_path / "inbox", small, "landed_files")
    source.deliver(files[:20])
    streams.stream_landed_files_load(spark, source.folder, target)
    snapshot = {
        name: to_multiset(Warehouse(spark, target).read(name))
        for name in schemas.WAREHOUSE_TABLES
    }

    source.deliver(files[20:45])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(file_loads, "load_staged", fail_after(file_loads.load_staged))
        streams.stream_landed_files_load(spark, source.folder, target)
    source.deliver(files[45:])
    facts = streams.stream_landed_files_load(spark, source.folder, target)
    assert to_multiset(facts) == expected_sequential_load(small)
    assert all(
        not rows - to_multiset(Warehouse(spark, target).read(name))
        for name, rows in snapshot.items()
    )


def test_follow_files_command_ingests_each_file_once(spark, tmp_path):
    site_dir = tmp_path / "raw" / "a.example"
    target = str(tmp_path / "warehouse")
    site_dir.mkdir(parents=True)
    command = ["follow-files", f"--files={site_dir.parent}", f"--warehouse={target}"]
    (site_dir / "PCA_202102.csv").write_text(
        f"{CSV_HEADER}\n202102,NORTH,Doxepin,1,1\n"
    )
    (site_dir / "broken.csv").write_bytes(b"\xff\xfe")
    cli.main(command)
    (site_dir / "PCA_202102.csv").write_text(
        f"{CSV_HEADER}\n202103,NORTH,Doxepin,9,9\n"
    )
    (site_dir / "PCA_202101 (1).csv").write_text(
        f"{CSV_HEADER}\n202101,NORTH,Doxepin,2,2\n202102,NORTH,Doxepin,3,3\n"
    )
    cli.main(command)
    facts = Warehouse(
        spark, target, fact_schema=schemas.PRESCRIPTIONS_WITH_LINEAGE_SCHEMA
    ).read("prescriptions")
    assert to_multiset(facts.select("items", "site", "filename")) == to_multiset(
        [(1, "a.example", "PCA_202102.csv"), (2, "a.example", "PCA_202101 (1).csv")]
    )


def test_top_level_and_site_files_are_ingested_once(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    target = str(tmp_path / "warehouse")
    (raw_dir / "a.example" / "deeper").mkdir(parents=True)
    for month, subdir in enumerate(["", "a.example", "a.example/deeper"], start=1):
        (raw_dir / subdir / "PCA.csv").write_text(
            f"{CSV_HEADER}\n20210{month},NORTH,Doxepin,{month},1\n"
        )
    args = spark, str(raw_dir), ["Doxepin"], target
    runs = [file_loads.ingest_landing_dir(*args) for _ in range(2)]
    assert [(run.files_read, run.facts_inserted) for run in runs] == [(2, 2), (0, 0)]
    facts = runs[-1].warehouse.read("prescriptions")
    assert to_multiset(facts.select("items", "site")) == to_multiset(
        [(1, ""), (2, "a.example")]
    )


def test_incremental_forecast_matches_batch_forecast(spark, small):
    facts = streams.stream_landed_files_load(spark, small)
    incremental_df = streams.stream_monthly_update(spark, small)
    batch_df = forecasting.build_forecast_table(forecasting.collect_histories(facts))
    assert to_multiset(incremental_df.drop("fact_rows")) == to_multiset(batch_df)
    counts = incremental_df.filter("fact_rows > 0").select("year_month", "fact_rows")
    assert to_multiset(counts) == to_multiset(facts.groupBy("year_month").count())


def test_update_without_files_returns_empty_forecast(spark, empty):
    assert streams.stream_monthly_update(spark, empty).isEmpty()
