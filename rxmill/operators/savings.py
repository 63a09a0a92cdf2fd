"""Potential savings from paying the median price for a drug or switching to cheaper drugs."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.months import extract_year
from rxmill.functions.ratios import safe_ratio
from rxmill.operators import comparisons, ranking, staging, totals
from rxmill.schemas import SUBSTANCE, UNROUNDED_MONEY
from rxmill.sources.scratch import materialize_lookup, materialize

DEFAULT_SWITCH_PERCENT = 10
MARKET_KEY = ["year_month", SUBSTANCE]

# Price buckets are 0.01 wide on a log scale, so each market has at most a few thousand buckets.
BUCKETS_PER_LOG_UNIT = 100


def practice_price_savings(
    lines: DataFrame, substances: staging.Substances
) -> DataFrame:
    """Estimate each practice's annual savings if it paid the median practice's cost per item.

    A cell is the total for one practice, month and substance. Only cells with positive items and
    cost are included, and each is benchmarked against the cells for the same month and substance.
    ``top_substance`` is the substance with the practice's largest potential saving.
    """
    items = F.col("items")
    cost = F.col("nic")
    saving = F.col("saving")
    practice_lines = lines.filter(F.isnotnull("practice_code"))
    sums = staging.aggregate_exact_sums(practice_lines, substances, ["practice_code"])
    positive_sums = sums.filter((items > 0) & (cost > 0)).withColumns(
        {"items": items.cast("long"), "nic": cost.cast(UNROUNDED_MONEY)}
    )
    cells = materialize(
        positive_sums.withColumn("price", safe_ratio(cost, items).rounded(4)),
        "practice-cells",
    )

    practice_year_key = ("region_name", "practice_code", "year")
    is_above_benchmark = F.col("price") > F.col("benchmark")
    excess_cost = (
        F.when(is_above_benchmark, cost - items * F.col("benchmark"))
        .otherwise(0)
        .cast(UNROUNDED_MONEY)
    )
    top_saving = ranking.highest(F.when(saving > 0, saving), SUBSTANCE)
    return (
        cells.join(
            materialize_lookup(_compute_median_prices(cells), "benchmarks"), MARKET_KEY
        )
        .withColumn("year", extract_year(F.col("year_month")))
        .groupBy(*practice_year_key, SUBSTANCE)
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_above_benchmark).alias("cells_above"),
            *(F.sum(name).alias(name) for name in ("items", "nic")),
            F.sum(excess_cost).alias("saving"),
        )
        .groupBy(*practice_year_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("cells", "cells_above")),
            F.sum(items).alias("total_items"),
            F.sum(cost).cast(UNROUNDED_MONEY).alias("total_cost"),
            F.sum(saving).cast(UNROUNDED_MONEY).alias("possible_saving"),
            top_saving[SUBSTANCE].alias("top_substance"),
        )
    )


def drug_switch_savings(
    facts: DataFrame,
    dates: DataFrame,
    regions: DataFrame,
    drugs: DataFrame,
    percent: float = DEFAULT_SWITCH_PERCENT,
) -> DataFrame:
    """Estimate annual savings per region from switching cost-burden drugs to cost-efficient ones.

    ``percent`` of each cost-burden drug's items are repriced at the pooled cost per item of all
    cost-efficient drugs in the same region and year. This is a price comparison only and does not
    imply that the drugs are clinically interchangeable.
    """
    classification = F.col("classification")
    drug_classes = comparisons.drug_efficiency(facts, drugs).filter(
        classification != "Neutral"
    )
    burden_substance = F.when(classification == "Cost Burden", F.col(SUBSTANCE)).alias(
        SUBSTANCE
    )
    drug_classes = materialize_lookup(
        drug_classes.join(drugs, SUBSTANCE).select("drug_id", burden_substance),
        "drug-classes",
    )
    # Cost-efficient drugs have a null substance, so they aggregate to one row per region and year.
    sums = totals.sum_by(
        facts.join(drug_classes, "drug_id").join(dates, "date_id"),
        "region_id",
        "year",
        SUBSTANCE,
    )
    items = F.col("items")
    cost = F.col("nic")
    alternative = F.col("other")
    is_alternative = F.isnull(SUBSTANCE) & (items > 0) & (cost > 0)
    alternative_agg = F.max(F.when(is_alternative, F.struct("items", "nic")))
    decimal_type = "decimal(30,2)"
    scaled_diff = (cost * alternative["items"]).cast(decimal_type) - (
        alternative["nic"] * items
    ).cast(decimal_type)
    numerator, denominator = (Decimal(str(percent)) / 100).as_integer_ratio()
    return (
        sums.withColumn(
            "other", alternative_agg.over(Window.partitionBy("region_id", "year"))
        )
        .filter(F.isnotnull(SUBSTANCE) & (items > 0))
        .join(regions, "region_id")
        .select(
            "year",
            "region_name",
            SUBSTANCE,
            *totals.volume_and_cost_columns(),
            safe_ratio(alternative["nic"], alternative["items"])
            .rounded(4, precision=22)
            .alias("alternative_cpi"),
            safe_ratio(scaled_diff * numerator, alternative["items"] * denominator)
            .rounded(2)
            .alias("saving_gbp"),
        )
    )


def _compute_median_prices(cells: DataFrame) -> DataFrame:
    """Compute the exact lower median price per market (month and substance) as ``benchmark``.

    Bucket counts identify the bucket containing the median, so only its prices need sorting.
    """
    count = F.col("count")
    cumulative_count = F.col("reached")
    median_rank = F.col("middle")
    bucketed = cells.withColumn(
        "band", F.floor(F.log1p("price") * BUCKETS_PER_LOG_UNIT)
    )
    market_window = Window.partitionBy(MARKET_KEY)
    median_buckets = (
        bucketed.groupBy(*MARKET_KEY, "band")
        .count()
        .withColumn("reached", F.sum(count).over(market_window.orderBy("band")))
        .withColumn("middle", F.shiftright(F.sum(count).over(market_window) + 1, 1))
        .filter(
            (cumulative_count >= median_rank) & (cumulative_count - count < median_rank)
        )
        .select(
            *MARKET_KEY,
            "band",
            (median_rank - cumulative_count + count).alias("middle"),
        )
    )
    return (
        bucketed.join(
            materialize_lookup(median_buckets, "middle-bands"), [*MARKET_KEY, "band"]
        )
        .groupBy(*MARKET_KEY, "middle", "price")
        .count()
        .withColumn("reached", F.sum(count).over(market_window.orderBy("price")))
        .filter(cumulative_count >= median_rank)
        .groupBy(MARKET_KEY)
        .agg(F.min("price").alias("benchmark"))
    )
