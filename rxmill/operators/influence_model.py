"""Jointly estimate the effects of drugs, regions and months on cost per item.

The model is a ridge regression of log cost per item, over facts with positive items and cost. One
scan reduces the facts to their two-way marginals. The number of regions grows with the data, so
region effects are eliminated from the normal equations on the executors. The conjugate gradient
method solves for the rest, with one feature index (``slot``) for each drug and month that has
facts. Every step is an aggregation over the marginals, so no matrix is ever built and only
effect vectors are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.evaluation import constant
from rxmill.operators.influencers import with_influence_rank
from rxmill.operators.totals import sum_where
from rxmill.schemas import SUBSTANCE
from rxmill.sources.scratch import materialize_lookup, materialize, numbered

CONVERGENCE_TOLERANCE = 1e-9


def estimate_joint_effects(
    facts: DataFrame,
    dates: DataFrame,
    regions: DataFrame,
    drugs: DataFrame,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate each drug, region and month effect on cost per item, controlling for the other two.

    Unlike a univariate comparison, a region does not look expensive just because it prescribes
    expensive drugs. ``penalty`` shrinks the effects of categories with few facts towards zero.
    ``cpi_multiplier`` is relative to ``baseline_cpi``, the geometric mean cost per item.
    """
    marginals = materialize(
        _compute_two_way_marginals(facts, dates, regions, drugs), "model-margins"
    )
    features = materialize_lookup(
        numbered(_get_shared_features(marginals, dates, drugs), "slot", 0),
        "model-slots",
    )
    cooccurrences = materialize(
        _build_cooccurrence_counts(marginals, features), "model-mixes"
    )
    feature_stats = features.select(
        "slot", F.col("dimension") == "drug", "fact_rows", "total"
    ).toArrow()
    _, is_drug, counts, sums = (
        column.to_numpy() for column in feature_stats.sort_by("slot").columns
    )
    solution = _to_array_literal(
        _solve_effects(cooccurrences, is_drug, counts, sums, penalty)
    )

    residual = F.col("total") - _sum_feature_effects(solution)
    region_effects = cooccurrences.join(regions, "region_id").select(
        F.lit("region").alias("dimension"),
        F.col("region_name").alias("category"),
        "fact_rows",
        (residual / (F.col("fact_rows") + penalty)).alias("effect"),
    )
    feature_effects = features.select(
        "dimension", "category", "fact_rows", solution[F.col("slot")]
    )
    effects = materialize(region_effects.union(feature_effects), "effects")
    baseline = float(np.exp(sums.sum() / max(counts.sum(), 1)))
    return with_influence_rank(_to_multipliers(effects, baseline))


def _compute_two_way_marginals(
    facts: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Count facts and sum log cost per item for each pair of region, drug and month dimensions."""
    log_cpi = F.log(F.col("nic").cast("double") / F.col("items"))
    grouping_sets = [
        ("region_id", "drug_id"),
        ("region_id", "date_id"),
        ("drug_id", "date_id"),
    ]
    return (
        facts.filter((F.col("items") > 0) & (F.col("nic") > 0))
        .join(drugs, "drug_id", "semi")
        .join(dates, "date_id", "semi")
        .join(regions, "region_id", "semi")
        .groupingSets(grouping_sets, "region_id", "drug_id", "date_id")
        .agg(F.count("*").alias("rows"), F.sum(log_cpi).alias("total"))
    )


def _get_shared_features(
    marginals: DataFrame, dates: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return the drugs and months that have facts, with fact counts and log cost per item sums."""

    def aggregate_dimension(
        dimension: str, dimension_df: DataFrame, id_column: str, name_column: str
    ) -> DataFrame:
        member_totals = (
            marginals.filter(F.isnull("region_id"))
            .groupBy(id_column)
            .sum("rows", "total")
        )
        joined = member_totals.join(dimension_df, id_column)
        return joined.select(
            F.lit(dimension), id_column, name_column, "sum(rows)", "sum(total)"
        )

    features = aggregate_dimension("drug", drugs, "drug_id", SUBSTANCE)
    features = features.union(
        aggregate_dimension("month", dates, "date_id", "year_month")
    )
    return features.toDF("dimension", "id", "category", "fact_rows", "total")


def _build_cooccurrence_counts(marginals: DataFrame, features: DataFrame) -> DataFrame:
    """Collect each region's fact counts by feature, and each drug's by month, into ``mix``."""
    for dimension, id_column in (("drug", "drug_id"), ("month", "date_id")):
        feature_indices = features.filter(F.col("dimension") == dimension).select(
            "id", "slot"
        )
        marginals = marginals.join(
            feature_indices.toDF(id_column, dimension), id_column, "left"
        )
    has_month = F.isnotnull("month")
    drug_index = F.when(F.isnull("region_id"), F.col("drug")).alias("drug_slot")
    entry = F.struct(F.coalesce("month", "drug").alias("slot"), "rows")
    return marginals.groupBy("region_id", drug_index).agg(
        F.collect_list(entry).alias("mix"),
        sum_where(has_month, "rows").alias("fact_rows"),
        sum_where(has_month, "total").alias("total"),
    )


def _solve_effects(
    cooccurrences: DataFrame,
    is_drug: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve for feature effects. Every fact has one drug, so drug effects absorb the intercept."""

    def sum_by_feature(entry_weight: Column, drug_term: Column) -> np.ndarray:
        """Sum ``entry_weight`` times each entry's count by feature, plus ``drug_term`` per drug."""
        entries = cooccurrences.select(
            "drug_slot",
            entry_weight.alias("to_parts"),
            drug_term.alias("to_drug"),
            "mix",
        ).select("*", F.posexplode("mix").alias("place", "part"))
        first_entry_drug_index = F.when(F.col("place") == 0, F.col("drug_slot"))
        entry_term = F.col("part.rows") * F.col("to_parts")
        terms = entries.select(
            F.stack(
                F.lit(2), "part.slot", entry_term, first_entry_drug_index, "to_drug"
            )
        ).dropna()
        indices, values = terms.groupBy("col0").sum("col1").toArrow().columns
        return np.bincount(indices.to_numpy(), values.to_numpy(), len(counts))

    def with_intercept(values: np.ndarray) -> np.ndarray:
        return np.append(values, values[is_drug].sum())

    def matvec(coefficients: np.ndarray) -> np.ndarray:
        effects = coefficients[:-1] + is_drug * coefficients[-1]
        vector = _to_array_literal(effects)
        region_term = -_sum_feature_effects(vector) / (F.col("fact_rows") + penalty)
        cross_terms = sum_by_feature(
            F.coalesce(vector[F.col("drug_slot")], region_term),
            _sum_feature_effects(vector),
        )
        return with_intercept(counts * effects + cross_terms) + np.append(
            penalty * coefficients[:-1], 0
        )

    region_mean = F.when(
        F.isnull("drug_slot"), F.col("total") / (F.col("fact_rows") + penalty)
    )
    rhs = with_intercept(sums - sum_by_feature(region_mean, F.lit(0.0)))
    intercept_weight = max(
        cooccurrences.filter(F.isnull("drug_slot")).count() * penalty, 1
    )
    coefficients = _solve_conjugate_gradient(
        matvec, rhs, np.append(counts + penalty, intercept_weight)
    )
    return coefficients[:-1] + is_drug * coefficients[-1]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system using ``matvec`` and a ``diagonal`` preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > CONVERGENCE_TOLERANCE**2 * max(initial_error, 1):
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _to_array_literal(values: np.ndarray) -> Column:
    return constant(values.tolist(), "array<double>")


def _sum_feature_effects(effects: Column) -> Column:
    """Sum the effects of the features in a row's ``mix``, weighted by their fact counts."""
    return F.aggregate(
        "mix",
        F.lit(0.0),
        lambda acc, entry: acc + entry["rows"] * effects[entry["slot"]],
    )


def _to_multipliers(effects: DataFrame, baseline: float) -> DataFrame:
    """Centre each dimension's effects on their fact-weighted mean and exponentiate them."""
    weighted_mean = F.sum(F.col("effect") * F.col("fact_rows")) / F.sum("fact_rows")
    dimension_means = effects.groupBy("dimension").agg(weighted_mean.alias("centre"))
    mean_by_dimension = dimension_means.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    multiplier = F.exp(F.col("effect") - mean_by_dimension[F.col("dimension")])
    return effects.withColumn("cpi_multiplier", multiplier).select(
        "dimension",
        "category",
        "fact_rows",
        F.lit(baseline).alias("baseline_cpi"),
        "cpi_multiplier",
        (baseline * (F.col("cpi_multiplier") - 1)).alias("cpi_lift"),
    )
