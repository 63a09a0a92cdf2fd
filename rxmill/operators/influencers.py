"""Univariate analysis of how each drug and each region affects cost per item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.functions.ratios import sortable_quotient
from rxmill.operators.ranking import with_row_number
from rxmill.schemas import SUBSTANCE
from rxmill.sources.scratch import materialize


def key_influencers(
    facts: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Rank drugs and regions separately by lift: mean cost per item minus that of all other facts.

    Sums use decimal arithmetic, so lifts and ties are deterministic regardless of row order.
    """
    categories = F.create_map(F.lit("drug"), SUBSTANCE, F.lit("region"), "region_name")
    category_totals = materialize(
        facts.filter(F.col("items") != 0)
        .groupBy("region_id", "drug_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(sortable_quotient("nic", "items")).alias("total"),
        )
        .join(regions, "region_id")
        .join(drugs, "drug_id")
        .select(F.explode(categories).alias("dimension", "category"), "rows", "total")
        .groupBy("dimension", "category")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("total").cast("decimal(36,18)").alias("total"),
        ),
        "influencers",
    )
    grand_totals = category_totals.filter(F.col("dimension") == "drug").agg(
        F.struct(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    )
    row_count, total = F.col("rows"), F.col("total")
    category_mean = total.cast("double") / row_count
    complement_mean = F.try_divide(
        (F.col("all.total") - total).cast("double"), F.col("all.rows") - row_count
    )
    lifts = category_totals.withColumn("all", grand_totals.scalar()).select(
        "dimension",
        "category",
        row_count.alias("fact_rows"),
        category_mean.alias("mean_cpi_inside"),
        complement_mean.alias("mean_cpi_outside"),
        (category_mean - complement_mean).alias("cpi_lift"),
    )
    return with_influence_rank(lifts)


def with_influence_rank(lifts: DataFrame) -> DataFrame:
    """Add ``influence_rank``, ranking each dimension's categories by descending ``cpi_lift``."""
    sort_order = [F.desc_nulls_last("cpi_lift"), F.asc("category")]
    return with_row_number(lifts, "dimension", sort_order, "influence_rank")
