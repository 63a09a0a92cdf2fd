"""Drill down from the national total by drug, then region, then year, then month."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.operators import ranking, totals
from rxmill.schemas import SUBSTANCE, union_by_name

LEVELS = (SUBSTANCE, "region_name", "year", "year_month")

# Target facts per task. Nearly every fact becomes an in-memory node many times its shuffled size.
# This many rows fill a hash table of about 16 MB; inserts get slower in larger tables.
TASK_FACTS = 125_000


def decomposition_tree(
    facts: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Compute items and cost for every node; level 0 is the grand total and level 4 a single month.

    Facts are shuffled once, by region and before names are joined, so levels 2 to 4 are aggregated
    within partitions. Levels 0 and 1 are rolled up from partial sums. The partition count scales
    with the input to keep task size stable. Region names are added with a shuffle hash join, so
    nodes are never sorted; region rows count towards partition size to keep the build side small.
    """
    level = F.col("level")
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(union_by_name([facts, regions]).count() / TASK_FACTS)
    )
    regions = regions.hint("shuffle_hash")
    dated_facts = facts.repartition(num_partitions, "region_id").join(
        F.broadcast(dates), "date_id"
    )
    period_cols = (
        F.when(level >= LEVELS.index(n) + 1, F.col(n)).alias(n) for n in LEVELS[2:]
    )
    exploded_facts = dated_facts.withColumn("level", F.explode(F.lit([2, 3, 4])))
    lower_levels = totals.sum_by_region(
        exploded_facts, regions, "drug_id", "level", *period_cols
    ).join(drugs, "drug_id")
    upper_levels = (
        totals.sum_by_region(dated_facts, regions, "drug_id")
        .join(drugs, "drug_id")
        .rollup(SUBSTANCE)
        .agg((1 - F.grouping(SUBSTANCE)).alias("level"), *totals.sum_aggregates())
    )
    return union_by_name([upper_levels, lower_levels]).select(
        "level", *LEVELS, *totals.volume_and_cost_columns()
    )


def drill_path(
    facts: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return the path through the tree that follows the child with the most items at each level.

    The full tree is never built: totals per drug and region determine the upper levels, and only
    the facts for the top drug-region pair are aggregated by month.
    """
    dated_facts = facts.join(dates, "date_id")
    items = F.col("items")
    top_region = ranking.highest(items, "region_name", "region_id", "items")
    upper_levels = F.array(
        _build_drill_step(F.lit("Total"), totals.grand_total_over_drugs(items)),
        _build_drill_step(F.col(SUBSTANCE), items),
        _build_drill_step(F.col("region.region_name"), F.col("region.items")),
    )
    top_pair = (
        totals.sum_by_region(dated_facts, regions, "drug_id")
        .groupBy("drug_id")
        .agg(F.sum(items).alias("items"), top_region.alias("region"))
        .join(drugs, "drug_id")
        .withColumn("upper_levels", upper_levels)
        .orderBy(items.desc(), SUBSTANCE)
        .limit(1)
        .select("drug_id", "region.region_id", "upper_levels")
    )

    top_pair_facts = dated_facts.join(F.broadcast(top_pair), ["drug_id", "region_id"])
    year = F.col("year").cast("string")
    year_items = F.col("year_items")
    lower_levels = F.array(
        _build_drill_step(year, year_items),
        _build_drill_step(F.col("year_month"), items),
    )
    return (
        totals.sum_by(top_pair_facts, "upper_levels", "year", "year_month")
        .withColumn("year_items", F.sum(items).over(Window.partitionBy("year")))
        .orderBy(year_items.desc(), year, items.desc(), "year_month")
        .limit(1)
        .select(
            F.posexplode(F.concat("upper_levels", lower_levels)).alias("level", "step")
        )
        .select("level", "step.*")
    )


def _build_drill_step(member: Column, items: Column) -> Column:
    return F.struct(member.alias("member"), items.alias("total_items"))
