"""Check physical plan properties that determine whether the queries scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from rxmill.operators import (
    combining,
    constraints,
    dashboard,
    discovery,
    downloads,
    drilldown,
    exploration,
    forecasting,
    profiling,
    staging,
)
from rxmill.plans import exploring, inputs, measures, reporting
from rxmill.schemas import DIMENSION_TABLES
from rxmill.sources import scratch, tables
from rxmill.sources.landing import LandingZone


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode=None):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("summed", [staging.stage, staging.ledger])
def test_staging_scans_and_shuffles_once_with_partial_aggregation(
    large, small, plan_of, summed
):
    plan = plan_of(summed(*inputs.read_extract(large, small)))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("prescribing_rows.parquet")
        == 1
    )
    assert (
        "partial_sum" in plan and "practice_code" not in plan and "Python" not in plan
    )


def test_exact_quartiles_scan_extract_once(large, small, plan_of):
    profile = exploring.profile_numeric(large, small)
    profile.collect()
    assert plan_of(profile).partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_exact_quartiles_scan_only_precomputed_counts(large, small, plan_of):
    lines = tables.read_table(large, small, "prescribing_rows")
    counts = scratch.materialize(profiling.value_counts(lines), "counts")
    profile = profiling.profile_numeric(lines, counts)
    profile.collect()
    plan = plan_of(profile).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "prescribing_rows" not in plan


def test_histogram_reads_input_once_for_range_and_bins(large):
    rows_read = large.sparkContext.accumulator(0)

    @F.udf("string")
    def counting_udf(row_id):
        rows_read.add(1)
        return str(row_id)

    study_df = large.range(0, 5, 1, 1).select(
        F.lit("2021-01").alias("year_month"),
        counting_udf("id").alias("region_name"),
        F.lit("A").alias("bnf_chemical_substance"),
        F.col("id").alias("items"),
        F.lit(12).cast("decimal(16,4)").alias("cost"),
    )
    bins = sorted(exploration.drug_cpi_histogram(study_df, "A", bins=3).collect())
    assert [row.frequency for row in bins] == [2, 1, 1]
    assert rows_read.value == 5


def test_files_are_parsed_without_shuffle_or_python_udf(large, small, plan_of):
    plan = plan_of(
        combining.combine_files(tables.read_table(large, small, "landed_files"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_link_filter_evaluates_decode_udf_once(large, small, plan_of):
    plan = plan_of(
        discovery.get_offered_months(
            tables.read_table(large, small, "portal_responses")
        )
    )
    assert plan.count("ArrowEvalPython") == 1


def test_drug_filter_is_pushed_down(large, small, plan_of):
    plan = plan_of(exploring.drug_volume_vs_cpi(large, small, drug="Alpha"))
    assert "EqualTo(bnf_chemical_substance,Alpha)" in plan


def test_year_filter_is_pushed_down(large, small, plan_of):
    plan = plan_of(exploring.top_drugs_in_year(large, small, year=2022))
    assert "StringStartsWith(year_month,2022)" in plan


def test_text_table_is_repartitioned_only_if_scan_underuses_cores(
    large, sample, plan_of, monkeypatch
):
    monkeypatch.setattr(type(large.sparkContext), "defaultParallelism", 2)
    assert "Exchange" in plan_of(tables.read_text_table(large, sample, "landed_files"))
    monkeypatch.setattr(tables, "MIN_SPLIT_BYTES", 1000)
    assert "Exchange" not in plan_of(
        tables.read_text_table(large, sample, "landed_files")
    )


def test_no_shuffle_after_forecast_udf(large, small, plan_of):
    histories = forecasting.collect_histories(
        inputs.load_dated_facts(large, small), ["region_id"]
    )
    plan = plan_of(forecasting.build_forecast_table(histories))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan.partition("ArrowEvalPython")[0]


@pytest.mark.parametrize(
    "query", [measures.region_cost_premium, measures.key_influencers]
)
def test_region_queries_avoid_broadcasts_and_single_partition_windows(
    large, small, plan_of, query
):
    window_nodes = [
        line for line in plan_of(query(large, small)).splitlines() if "Window" in line
    ]
    assert all("slice" in line for line in window_nodes)
    assert "Broadcast" not in plan_of(query(large, small))


def test_lookup_is_broadcast_only_below_size_threshold(
    large, small, plan_of, monkeypatch
):
    expected = reporting.annual_summary(large, small)
    assert "BroadcastHashJoin" in plan_of(expected)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 10)
    shuffled = reporting.annual_summary(large, small)
    assert "Broadcast" not in plan_of(shuffled)
    assert shuffled.collect() == expected.collect()


def test_year_and_drug_filters_are_pushed_down_to_fact_scan(large, small, plan_of):
    assert "In(date_id" in plan_of(reporting.region_change(large, small))
    assert "EqualTo(drug_id" in plan_of(reporting.drug_annual_trend(large, small))


def test_selecting_files_does_not_shuffle_their_contents(
    large, small, plan_of, tmp_path
):
    responses, files = tables.read_tables(
        large, small, "portal_responses", "landed_files"
    )
    worklist = discovery.resolve_download_urls(responses).withColumn(
        "is_due", F.lit(True)
    )
    zone = LandingZone(large, str(tmp_path), files)
    for contents_df in (
        downloads.fetch_due_files(worklist, responses),
        zone.read(worklist),
    ):
        assert "Exchange hashpartitioning" not in plan_of(contents_df)


def test_dashboard_shuffles_facts_once_and_never_by_drug_alone(large, small, plan_of):
    facts, dates, regions, drugs = tables.read_facts_and_dimensions(
        large, small, *DIMENSION_TABLES
    )
    trends = dashboard.regional_trends(facts, dates, regions, drugs)
    fact_and_dim_keys = ["region_id"] * 2
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan_of(trends))
        == fact_and_dim_keys
    )

    selections = scratch.materialize(
        dashboard.build_overview(trends, 2021, 2025), "selections"
    )
    cards = dashboard.cards(
        selections, regions, tables.read_table(large, small, "forecasts")
    )
    for df in (cards, measures.region_cost_bridge(large, small)):
        joins = [line for line in plan_of(df).splitlines() if "SortMergeJoin" in line]
        assert all("region" in join for join in joins)


def test_decomposition_tree_partition_size_stays_bounded_as_facts_grow(
    spark, monkeypatch
):
    monkeypatch.setattr(drilldown, "TASK_FACTS", 1000, raising=False)
    dates = spark.sql("SELECT 0L AS date_id, 2021 AS year, '2021-01' AS year_month")
    drugs = spark.sql("SELECT 0L AS drug_id, 'A' AS bnf_chemical_substance")
    for count in (10_000, 40_000):
        regions = spark.range(count).selectExpr(
            "id AS region_id", "string(id) AS region_name"
        )
        facts = spark.range(count).selectExpr(
            "id AS region_id",
            "id % 1 AS date_id",
            "id % 1 AS drug_id",
            "1L AS items",
            "2.5 AS nic",
        )
        tree = drilldown.decomposition_tree(facts, dates, regions, drugs)
        partition_sizes = [
            size for _, size in tree.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 3 * count + 2
        assert max(partition_sizes) < 3 * 1200


def test_decomposition_tree_joins_region_names_without_sorting(large, small, plan_of):
    plan = plan_of(measures.decomposition_tree(large, small))
    assert "ShuffledHashJoin [region_id" in plan and "Sort" not in plan


def test_decomposition_tree_partition_count_scales_with_regions(
    large, small, plan_of, monkeypatch
):
    monkeypatch.setattr(type(large.sparkContext), "defaultParallelism", 2)
    facts, dates, drugs = tables.read_facts_and_dimensions(
        large, small, "dates", "drugs"
    )
    ids = large.range(9 * drilldown.TASK_FACTS)
    regions = ids.selectExpr("id AS region_id", "string(id) AS region_name")
    plan = plan_of(drilldown.decomposition_tree(facts, dates, regions, drugs))
    assert set(re.findall(r"hashpartitioning\(region_id#\w+, (\d+)", plan)) == {"10"}


def test_constraint_checks_shuffle_keys_once_without_measures(
    large, small, plan_of, monkeypatch
):
    staged = scratch.materialize(inputs.load_staged_rows(large, small), "staged")
    plans = []

    def materialize_spy(df, purpose):
        plans.append(plan_of(df, "formatted"))
        return F.broadcast(scratch.materialize(df, purpose))

    monkeypatch.setattr(constraints, "materialize", materialize_spy)
    result = constraints.check_constraints(tables.read_warehouse(large, small), staged)
    plans.append(plan_of(result, "formatted"))
    normalized_plans = re.sub(r"#\w+", "", "".join(plans))
    shuffles = re.findall(
        r"Input .*: \[(.*)\]\nArguments: hashpartitioning\((.*)", normalized_plans
    )
    assert not any({"items", "nic"} & {*columns.split(", ")} for columns, _ in shuffles)
    key = "date_id, region_id, drug_id"
    key_shuffles = [
        columns
        for columns, partitioning in shuffles
        if re.match(rf"{key}, \d", partitioning)
    ]
    fact_columns = f"{key}, count, max"
    batch_columns = f"{key}, broken"
    duplicate_columns = key
    assert key_shuffles == [fact_columns, batch_columns, duplicate_columns]
    assert "SortAggregate" in plans[0]


def test_materialized_lookup_is_broadcast_only_within_byte_and_row_limits(
    large, plan_of
):
    def is_broadcast(df):
        return "Broadcast" in plan_of(
            large.range(9).join(scratch.materialize_lookup(df, "trial"), "id")
        )

    assert is_broadcast(large.range(1000))
    assert not is_broadcast(large.range(2_000_000).withColumn("id", F.lit(1)))
    assert not is_broadcast(large.range(400_000).withColumn("text", F.expr("uuid()")))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch.new_scratch_path(spark, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    assert path != scratch.new_scratch_path(spark, "trial")
