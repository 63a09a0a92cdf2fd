"""Test star schema loads: first-write-wins semantics, stable surrogate keys and failure recovery."""

import calendar
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxmill import schemas
from rxmill.jobs import load
from rxmill.operators import constraints, totals
from rxmill.plans.ingestion_sql import STAGE_PRESCRIBING
from rxmill.plans.inputs import write_regional_forecast
from rxmill.schemas import (
    DIMENSION_TABLES,
    ID_COLUMNS,
    LINE_COLUMNS,
    NATURAL_KEYS,
    STAGED_SCHEMA,
)
from rxmill.sources import filesystem
from rxmill.sources.outputs import Output
from rxmill.sources.tables import read_warehouse, get_table
from rxmill.sources.warehouse import Warehouse
from tests.awkward_tables import make_date_row
from tests.helpers import to_multiset, make_df, records, write_data_dir

STAGED_BATCH = [
    (2021, "2021-01", "North", "Alpha", 1, Decimal("1.50")),
    (2021, "2021-02", "", "Alpha", 2, Decimal("2.50")),
    (2022, "2022-12", "North", "Beta", 3, Decimal("3.50")),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def staged(spark, tmp_path):
    output = Output(str(tmp_path / "staged"), "csv")
    output.write(make_df(spark, STAGED_SCHEMA, STAGED_BATCH))
    return output


def read_denormalized_facts(warehouse):
    facts = totals.named(warehouse.read("prescriptions"), *warehouse.dimensions())
    return to_multiset(facts.select(*LINE_COLUMNS))


def snapshot_warehouse(warehouse):
    return {
        name: to_multiset(warehouse.read(name)) for name in schemas.WAREHOUSE_TABLES
    }


def test_reload_inserts_nothing_and_ignores_updated_values(spark, warehouse, staged):
    first_report = load.load(warehouse, staged)
    assert first_report.inserted == {
        "dates": 3,
        "regions": 2,
        "drugs": 2,
        "prescriptions": 3,
    }
    before = snapshot_warehouse(warehouse)
    staged.write(
        make_df(spark, STAGED_SCHEMA, STAGED_BATCH).withColumn(
            "items", F.col("items") + 100
        )
    )
    assert set(load.load(warehouse, staged).inserted.values()) == {0}
    assert snapshot_warehouse(warehouse) == before


def test_new_dimension_rows_do_not_reuse_orphaned_foreign_keys(
    warehouse, staged, tmp_path
):
    orphans = [(i, i, i, i, 9, 9) for i in range(1, 5)]
    warehouse.copy_from(write_data_dir(tmp_path / "orphans", prescriptions=orphans))
    load.load(warehouse, staged)
    assert read_denormalized_facts(warehouse) == to_multiset(
        row[1:] for row in STAGED_BATCH
    )


def test_fact_ids_are_unique_across_monthly_loads(spark, warehouse):
    for row in STAGED_BATCH:
        load.load_staged(warehouse.create(), make_df(spark, STAGED_SCHEMA, [row]))
    assert len(
        to_multiset(warehouse.read("prescriptions").select("prescription_id"))
    ) == len(STAGED_BATCH)


def test_monthly_load_prunes_other_fact_partitions(spark, warehouse):
    load.load_staged(warehouse.create(), make_df(spark, STAGED_SCHEMA, STAGED_BATCH))
    january_id = (
        warehouse.read("dates").filter("year_month = '2021-01'").first().date_id
    )
    table_dir = Path(warehouse.table("prescriptions").path.removeprefix("file:"))
    other_month_files = [
        f
        for f in table_dir.rglob("part-*")
        if f.parent.name != f"month_id={january_id}"
    ]
    assert len(other_month_files) == 2
    for file in other_month_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not a Parquet file")
    late_rows = [STAGED_BATCH[0], (2021, "2021-01", "South", "Gamma", 4, Decimal(4))]
    inserted = load.load_staged(
        warehouse, make_df(spark, STAGED_SCHEMA, late_rows)
    ).inserted
    assert inserted == {"dates": 0, "regions": 1, "drugs": 1, "prescriptions": 1}


def test_surrogate_keys_are_contiguous_across_partitions(spark, tmp_path):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse = Warehouse(no_coalesce_session, str(tmp_path)).create()
    for offset in (0, 100):
        rows = [
            (2021, "2021-01", str(offset + n), "Alpha", 1, Decimal(1))
            for n in range(150)
        ]
        load.load_staged(warehouse, make_df(no_coalesce_session, STAGED_SCHEMA, rows))
    for name in ("regions", "prescriptions"):
        assert sorted(row[0] for row in warehouse.read(name).collect()) == [
            *range(1, 251)
        ]


def test_max_ids_fall_back_to_table_scan_without_metadata(spark, awkward):
    facts = records(awkward, "prescriptions")
    expected = {
        name: max(row[name] for row in facts)
        for name in schemas.PRESCRIPTIONS_SCHEMA.names[:4]
    }
    assert get_table(spark, awkward, "prescriptions").highest_ids() == expected


def test_load_deduplicates_staged_keys(spark, warehouse):
    load.load_staged(
        warehouse.create(), make_df(spark, STAGED_SCHEMA, STAGED_BATCH + STAGED_BATCH)
    )
    assert read_denormalized_facts(warehouse) == to_multiset(
        row[1:] for row in STAGED_BATCH
    )


def test_tables_are_registered_in_catalog(spark, tmp_path, staged):
    warehouse = Warehouse(spark, str(tmp_path / "named"), database="by_name").create()
    query = "SELECT year, sum(items) FROM by_name.prescriptions JOIN by_name.dates USING (date_id)"
    assert {table.name for table in spark.catalog.listTables("by_name")} == set(
        NATURAL_KEYS
    )
    assert spark.sql(f"{query} GROUP BY year").isEmpty()
    load.load(warehouse, staged)
    assert to_multiset(spark.sql(f"{query} GROUP BY year")) == to_multiset(
        [(2021, 3), (2022, 3)]
    )


def test_rows_with_unresolved_keys_are_skipped_and_counted(spark, warehouse):
    invalid_rows = [
        (2021, "2021-13", "North", "Alpha", 1, 1),
        (2021, "2021-01", None, "Alpha", 1, 1),
    ]
    report = load.load_staged(
        warehouse.create(), make_df(spark, STAGED_SCHEMA, STAGED_BATCH + invalid_rows)
    )
    assert (report.rows_unresolved, report.inserted["prescriptions"]) == (2, 3)


def test_missing_staged_input_raises_but_missing_forecast_only_warns(
    warehouse, staged, tmp_path, caplog
):
    missing_output = Output(str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        load.load(warehouse, missing_output)
    assert "forecasts" not in load.load(warehouse, staged, missing_output).inserted
    assert load.upsert_forecast(warehouse, missing_output, national=True) is None
    assert "no forecast output" in caplog.text
    assert warehouse.read("forecasts").isEmpty()


@pytest.mark.parametrize("stop_at", ["regions", "prescriptions"])
def test_retry_after_failure_does_not_duplicate_uncommitted_rows(
    spark, warehouse, staged, monkeypatch, stop_at
):
    original_rename = filesystem.rename

    def fail_before_commit(session, path, new_path):
        if f"/{stop_at}.parquet/" in path:
            raise InterruptedError
        original_rename(session, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", fail_before_commit)
        load.load(warehouse, staged)
    failure_snapshot = snapshot_warehouse(warehouse)
    assert failure_snapshot["dates"] and not failure_snapshot[stop_at]

    restarted = Warehouse(spark, warehouse.folder)
    load.load(restarted, staged)
    assert read_denormalized_facts(restarted) == to_multiset(
        row[1:] for row in STAGED_BATCH
    )
    assert all(
        not rows - snapshot_warehouse(restarted)[name]
        for name, rows in failure_snapshot.items()
    )


def test_source_tables_are_read_only(spark, awkward):
    table = get_table(spark, awkward, "drugs")
    with pytest.raises(ValueError, match="copy"):
        table.append(table.read())
    with pytest.raises(FileExistsError):
        Warehouse(spark, awkward).copy_from(awkward)


def test_forecast_upsert_is_idempotent_and_atomic(
    spark, warehouse, awkward, monkeypatch
):
    warehouse.copy_from(awkward, ["forecasts"])
    forecast_output = write_regional_forecast(spark, awkward)
    existing = to_multiset(warehouse.read("forecasts"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "touch", lambda *_: 1 / 0)
        load.upsert_forecast(warehouse, forecast_output, national=False)
    assert list(
        Path(warehouse.folder.removeprefix("file:")).glob(
            "forecasts.parquet/version=2/*"
        )
    )
    assert to_multiset(warehouse.read("forecasts")) == existing

    first = load.upsert_forecast(warehouse, forecast_output, national=False)
    merged = to_multiset(warehouse.read("forecasts"))
    assert (
        first.inserted
        and first.replaced
        and first.replaced + first.kept == len(existing)
    )
    second = load.upsert_forecast(warehouse, forecast_output, national=False)
    assert (second.inserted, second.kept) == (0, first.kept)
    assert load.load_forecast(warehouse, forecast_output, national=False).rows == 0
    assert to_multiset(spark.table(f"{warehouse.database}.forecasts")) == merged


def test_constraint_checks_handle_null_and_duplicate_keys(spark, tmp_path):
    # All rows are synthetic test data.
    long_name, (hashed_id,) = "W" * 101, spark.sql("SELECT hash('New')").first()
    folder = write_data_dir(
        tmp_path,
        dates=[make_date_row(1, 2021, 1)],
        regions=[
            (1, "North"),
            (1, long_name),
            (2, "Twin"),
            (3, "Twin"),
            (None, "No Id"),
        ],
        drugs=[(1, "A")],
        prescriptions=[
            (1, 1, 1, 1, 1, 1),
            (2, 1, 1, 1, 1, 1),
            (2, 1, 2, 1, 1, 1),
            (3, 1, hashed_id, 1, 1, 1),
            (None, None, 1, 1, 1, 1),
            (None, None, 1, 1, 1, 1),
            (4, 1, None, None, 2**31, 1),
        ],
    )
    batch = [
        (2021, "2021-01", "North", "A", 1, 1),
        (2021, "2021-01", "North", "A", 1, 1),
        (2021, "2021-01", long_name, "A", 1, 10**10),
        (2021, "2021-01", "Twin", "A", 2**31, 1),
        (2021, "2021-01", "New", "A", 1, 1),
        (2021, "2021-01", "No Id", "B" * 201, 1, 1),
        (2021, "2021-02", "North", "A", 1, 1),
        (None, None, None, None, None, None),
    ]
    warehouse_tables = read_warehouse(spark, folder)
    staged = make_df(spark, STAGED_SCHEMA, batch)
    assert constraints.check_constraints(warehouse_tables, staged).collect() == [
        ("not_null", 4, 1),
        ("unique_key", 7, 4),
        ("date_exists", 2, 2),
        ("region_exists", 2, 3),
        ("drug_exists", 1, 2),
        ("region_width", 1, 1),
        ("drug_width", 0, 1),
        ("items_range", 1, 2),
        ("nic_range", 0, 1),
    ]
