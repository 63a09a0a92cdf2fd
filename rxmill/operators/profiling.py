"""Profiles of the raw extract: what is missing, how values spread and how full each month is."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions import months
from rxmill.operators import staging
from rxmill.operators.totals import or_zero, sum_where
from rxmill.schemas import LINE_COLUMNS, SUBSTANCE

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Value bands are a thousandth wide on a log scale, so 64-bit numbers fill under 90,000 of them.
BUCKETS_PER_LOG_UNIT = 1000

# A sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def value_counts(lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """The ``occurrences`` of each value of each column, null included, in one scan.

    A row has its value in the column that ``counted_column`` names, and null in the others.
    """
    names = [*dict.fromkeys(columns)]
    counted = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in names))
    return lines.groupingSets([[name] for name in names], *names).agg(
        counted.alias("counted_column"), F.count("*").alias("occurrences")
    )


def profile_columns(
    lines: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Type, row count, nulls and exact number of distinct values of each column, in one scan.

    Given their ``value_counts`` as ``counts``, the lines are not read again.
    """
    types = dict(lines.dtypes)
    counts = value_counts(lines, columns) if counts is None else counts

    def profile(name: str) -> Column:
        own = F.col("counted_column") == name
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(types[name]).alias("data_type"),
            or_zero(sum_where(own, "occurrences")).alias("row_count"),
            or_zero(sum_where(own & F.isnull(name), "occurrences")).alias("null_count"),
            F.count(name).alias("distinct_count"),
        )

    profiles = F.array(*map(profile, columns))
    return counts.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def profile_numeric(lines: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count, mean, standard deviation, extremes and exact quartiles of items, cost and year.

    Given their ``value_counts`` as ``counts``, the lines are not read again.
    """
    if counts is None:
        return compute_summary_stats(_select_numeric_columns(lines))
    return compute_summary_stats(
        _select_numeric_columns(counts, "occurrences"), weight="occurrences"
    )


def compute_summary_stats(numbers: DataFrame, weight: str | None = None) -> DataFrame:
    """Exact summary statistics of every column of a frame of doubles.

    ``weight`` names a further column that tells how many rows each row stands for.

    The built-in exact percentile gathers a column's values in one task. Here equal values are
    counted first and the counts are summed per narrow band of values. The bands' running total
    tells which few bands hold the quartiles, and only the distinct values of those are sorted.
    """
    value = F.col("value")
    columns = [name for name in numbers.columns if name != weight]
    times = (F.col(weight) if weight else F.lit(1)).alias("times")
    stacked = numbers.unpivot(times, columns, "column_name", "value").dropna()
    counted = stacked.groupBy("column_name", "value").agg(F.sum("times").alias("count"))
    band = (F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT).cast("long")
    # A join key that cannot be null adds no filter to the scan, so all three uses share one.
    banded = counted.withColumn("band", or_zero(band))
    bands = _bucket_values(banded)

    moments = bands.groupBy("column_name", "value_count", "mean").agg(
        F.sqrt(
            F.try_divide(F.sum("squared_deviations"), F.col("value_count") - 1)
        ).alias("std"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    names = numbers.sparkSession.range(1).select(F.explode(F.lit(columns)))
    return (
        names.toDF("column_name")
        .join(moments, "column_name", "left")
        .join(_compute_exact_quartiles(bands, banded), "column_name", "left")
        .fillna({"value_count": 0})
        .select(
            "column_name",
            "value_count",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def profile_numeric_approx(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Per year, quartiles of items and cost whose rank is off by at most ``1 / accuracy``."""
    values = _select_numeric_columns(lines).unpivot(
        "year", ["items", "cost"], "column_name", "value"
    )
    by_year = values.dropna().withColumn("year", F.col("year").cast("int"))
    return _compute_approx_quartiles(by_year, ["year", "column_name"], accuracy)


def drug_cpi_quartiles_approx(
    lines: DataFrame, substances: staging.Substances, accuracy: int = 1000
) -> DataFrame:
    """Per listed substance, the approximate spread of cost per item over its single lines."""
    unit_cost = F.try_divide(_as_double(lines, "nic"), _as_double(lines, "items"))
    listed = lines.filter(staging.is_listed(substances))
    values = listed.select(SUBSTANCE, unit_cost.alias("value")).dropna()
    return _compute_approx_quartiles(values, [SUBSTANCE], accuracy).toDF(
        SUBSTANCE, "line_count", "min_cpi", "q1_cpi", "median_cpi", "q3_cpi", "max_cpi"
    )


def monthly_coverage_approx(lines: DataFrame) -> DataFrame:
    """Per month as written, its lines and about how many substances, regions and practices."""

    def distinct(name: str) -> Column:
        # Sketches skip empty text, which is a value here, so they are fed hashes.
        fingerprint = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.hll_sketch_agg(fingerprint, SKETCH_BITS)
        # Only a merged sketch gives an estimate that does not depend on the order of the rows.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        lines.filter(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(
            F.count("*").alias("row_count"),
            distinct(SUBSTANCE).alias("approx_substances"),
            distinct("region_name").alias("approx_regions"),
            distinct("practice_code").alias("approx_practices"),
        )
    )


def _as_double(lines: DataFrame, name: str) -> Column:
    return staging.number(lines, name).cast("double")


def _select_numeric_columns(lines: DataFrame, *kept: str) -> DataFrame:
    period = F.col("year_month")
    return lines.select(
        _as_double(lines, "items").alias("items"),
        _as_double(lines, "nic").alias("cost"),
        F.when(months.is_period(period), months.extract_year(period))
        .cast("double")
        .alias("year"),
        *kept,
    )


def _bucket_values(counted: DataFrame) -> DataFrame:
    """Per band: its size, how many values come before it, and its part of the variance.

    Moments are taken about the band's edge and then moved to the mean, so nothing cancels.
    """
    edge = F.signum("band") * F.expm1(F.abs("band") / BUCKETS_PER_LOG_UNIT)
    offset = F.col("value") - edge
    count = F.col("count")
    size = F.col("size")
    bands = counted.groupBy("column_name", "band").agg(
        F.sum(count).alias("size"),
        F.sum(count * F.col("value")).alias("total"),
        F.sum(count * offset).alias("first_moment"),
        F.sum(count * offset * offset).alias("second_moment"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    column = Window.partitionBy("column_name")
    placed = bands.withColumns(
        {
            "value_count": F.sum(size).over(column),
            "mean": F.sum("total").over(column) / F.sum(size).over(column),
            "before": F.sum(size).over(column.orderBy("band")) - size,
        }
    )
    within = F.col("second_moment") - F.col("first_moment") ** 2 / size
    within = F.when(F.col("low") == F.col("high"), 0.0).otherwise(F.abs(within))
    between = size * (F.col("total") / size - F.col("mean")) ** 2
    return placed.withColumn("squared_deviations", within + between)


def _compute_exact_quartiles(bands: DataFrame, counted: DataFrame) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    positions = {
        name: (F.col("value_count") - 1) * share for name, share in QUARTILES.items()
    }
    neighbours = [
        side(position) for position in positions.values() for side in (F.floor, F.ceil)
    ]
    in_order = Window.partitionBy("column_name", "band").orderBy(value)

    def interpolated(position: Column) -> Column:
        below = F.max(F.when(_contains_position(F.floor(position), count), value))
        above = F.max(F.when(_contains_position(F.ceil(position), count), value))
        return below + (above - below) * (position % 1)

    return (
        bands.filter(
            F.greatest(
                *(_contains_position(place, F.col("size")) for place in neighbours)
            )
        )
        .join(counted, ["column_name", "band"])
        .withColumn("before", F.col("before") + F.sum(count).over(in_order) - count)
        .groupBy("column_name", "value_count")
        .agg(
            *(
                interpolated(position).alias(name)
                for name, position in positions.items()
            )
        )
        .drop("value_count")
    )


def _contains_position(place: Column, size: Column) -> Column:
    """Whether a zero-based place in the sorted values falls into this row's run of them."""
    return (F.col("before") <= place) & (place < F.col("before") + size)


def _compute_approx_quartiles(
    values: DataFrame, keys: list[str], accuracy: int
) -> DataFrame:
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )
