"""Reports built from the warehouse forecast table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.months import extract_year
from rxmill.functions.ratios import Ratio, percent, safe_ratio
from rxmill.operators.totals import sum_by, sum_where
from rxmill.schemas import MONEY, NATIONAL_REGION_ID, NATURAL_KEYS

FORECAST_KEY = NATURAL_KEYS["forecasts"]
OUTLOOK_MEASURES = ("items", "cost", "cpi")
INTERVAL_FIELDS = ("forecast", "lower", "upper")


def forecast_overview(forecasts: DataFrame) -> DataFrame:
    """Return actuals and point forecasts for past and future months."""
    return forecasts.select(
        *FORECAST_KEY,
        "actual_items",
        "actual_nic",
        "actual_cpi",
        _round_to_long("items_forecast").alias("items_forecast"),
        "nic_forecast",
        "cpi_forecast",
        "is_forecast",
    ).orderBy(*FORECAST_KEY)


def forecast_forward(forecasts: DataFrame) -> DataFrame:
    """Return forecasts for future months with their 80% prediction intervals."""
    formatters = {"items": _round_to_long, "nic": F.col, "cpi": F.col}
    suffixes = {"forecast": "forecast", "lower": "lower_80", "upper": "upper_80"}
    value_columns = [
        formatter(f"{measure}_{source_suffix}").alias(f"{measure}_{output_suffix}")
        for measure, formatter in formatters.items()
        for source_suffix, output_suffix in suffixes.items()
    ]
    return (
        forecasts.filter("is_forecast")
        .select(*FORECAST_KEY, *value_columns)
        .orderBy(*FORECAST_KEY)
    )


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Sum forecast items and cost by region, and derive cost per item from those totals."""
    items = F.sum("items_forecast")
    cost = F.sum("nic_forecast")
    return (
        forecasts.filter("is_forecast")
        .groupBy("region_id")
        .agg(
            F.count("*").alias("forecast_months"),
            _round_to_long(items).alias("total_forecast_items"),
            cost.cast(MONEY).alias("total_forecast_nic"),
            safe_ratio(cost, items).rounded(4, precision=22).alias("avg_forecast_cpi"),
        )
    )


def forecast_fit_error(forecasts: DataFrame) -> DataFrame:
    """Compute the absolute percentage error of fitted items and cost for each past month."""

    def abs_pct_error(measure: str) -> Column:
        actual = F.col(f"actual_{measure}")
        abs_error = F.abs(actual - F.col(f"{measure}_forecast"))
        return percent(abs_error, actual).rounded(2).alias(f"{measure}_abs_pct_error")

    historical = forecasts.filter(
        ~F.col("is_forecast") & F.col("actual_items").isNotNull()
    )
    return historical.select(
        *FORECAST_KEY,
        "actual_items",
        _round_to_long("items_forecast").alias("fitted_items"),
        abs_pct_error("items"),
        "actual_nic",
        F.col("nic_forecast").alias("fitted_nic"),
        abs_pct_error("nic"),
    ).orderBy(*FORECAST_KEY)


def outlook(forecasts: DataFrame) -> DataFrame:
    """Sum the latest year of actuals and the future months for each region that has both."""
    is_forecast = F.col("is_forecast")
    year = extract_year(F.col("year_month"))
    has_actuals = (
        ~is_forecast
        & F.col("actual_items").isNotNull()
        & F.col("actual_nic").isNotNull()
    )
    latest_year = F.max(F.when(has_actuals, year)).over(Window.partitionBy("region_id"))
    is_current = has_actuals & (year == F.col("current_year"))
    return (
        forecasts.withColumn("current_year", latest_year)
        .groupBy("region_id", "current_year")
        .agg(
            F.count_if(is_current).cast("int").alias("actual_months"),
            sum_where(is_current, "actual_items").alias("current_items"),
            sum_where(is_current, "actual_nic").alias("current_cost"),
            sum_where(is_forecast, "items_forecast").alias("forecast_items"),
            sum_where(is_forecast, "nic_forecast").alias("forecast_cost"),
        )
        .dropna(subset=["current_year", "forecast_items"])
    )


def outlook_value(measure: Column, period: str) -> Ratio:
    """Return an outlook row's ``current`` or ``forecast`` value for one of ``OUTLOOK_MEASURES``."""
    items = F.col(f"{period}_items")
    cost = F.col(f"{period}_cost")
    amount = F.when(measure == "items", items).otherwise(cost)
    return safe_ratio(amount, F.when(measure == "cpi", items).otherwise(1))


def forecast_vs_current_year(forecasts: DataFrame) -> DataFrame:
    """Compare each region's forecast with its latest year of actuals, one row per measure."""
    current, forecast = (
        outlook_value(F.col("measure"), period) for period in ("current", "forecast")
    )
    return (
        outlook(forecasts)
        .withColumn("measure", F.explode(F.lit([*OUTLOOK_MEASURES])))
        .select(
            "region_id",
            "measure",
            "current_year",
            "actual_months",
            current.rounded(4, precision=22).alias("current_value"),
            forecast.rounded(4, precision=22).alias("forecast_value"),
            forecast.percent_above(current).rounded(1).alias("pct_change"),
        )
        .withColumn("label", format_arrow_label(F.col("pct_change")))
    )


def forecast_outturn(
    forecasts: DataFrame, facts: DataFrame, dates: DataFrame
) -> DataFrame:
    """Evaluate each region's stored forecasts against the actuals since loaded for those months.

    ``mean_error`` is forecast minus actual. ``mean_ape`` excludes zero actuals, and cost per item
    is not scored for months with no items.
    """
    actuals = sum_by(facts.join(dates, "date_id"), *FORECAST_KEY)
    actuals = actuals.withColumn(
        "cpi", safe_ratio("nic", "items").rounded(4, precision=22)
    )

    def comparison_struct(measure: str) -> Column:
        sources = {"actual": measure} | {
            field: f"{measure}_{field}" for field in INTERVAL_FIELDS
        }
        fields = (
            F.col(source).cast("decimal(24,4)").alias(name)
            for name, source in sources.items()
        )
        return F.struct(F.lit(measure).alias("measure"), *fields)

    actual = F.col("actual")
    month_count = F.count("*")
    error = F.col("forecast") - actual
    is_below = actual < F.col("lower")
    is_above = ~is_below & (actual > F.col("upper"))
    mean_error = safe_ratio(F.sum(error).cast("decimal(28,4)"), month_count)
    return (
        forecasts.filter("is_forecast")
        .join(actuals, FORECAST_KEY)
        .select(
            "region_id",
            F.inline(F.array(*map(comparison_struct, ("items", "nic", "cpi")))),
        )
        .filter(actual.isNotNull())
        .groupBy("region_id", "measure")
        .agg(
            month_count.alias("months_scored"),
            mean_error.rounded(4, precision=22).alias("mean_error"),
            F.avg(100 * F.abs(F.try_divide(error.cast("double"), actual))).alias(
                "mean_ape"
            ),
            F.count_if(is_below).alias("months_below"),
            F.count_if(~is_below & ~is_above).alias("months_within"),
            F.count_if(is_above).alias("months_above"),
        )
    )


def aggregate_monthly_forecasts(forecasts: DataFrame) -> DataFrame:
    """Sum actuals, forecasts and bounds across regions for each month, and add a ``TOTAL`` row.

    A month that is past for some regions and future for others has two rows. The bounds are sums
    of the regional 80% bounds, so they do not themselves form an 80% interval. The total covers
    all future rows and has null bounds.
    """
    is_month_row = F.grouping("year_month") == 0
    aggregates = [F.sum("actual_items").alias("actual_items")]
    for name in (
        "actual_nic",
        *(f"{m}_{field}" for m in ("items", "nic") for field in INTERVAL_FIELDS),
    ):
        total = F.sum(name).cast(MONEY)
        is_bound = name.endswith(("lower", "upper"))
        aggregates.append(
            (F.when(is_month_row, total) if is_bound else total).alias(name)
        )
    cpi = safe_ratio("nic_forecast", "items_forecast").rounded(4, precision=22)
    grouping_sets = [("year_month", "is_forecast"), ("is_forecast",)]
    return (
        forecasts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.count_distinct("region_id").alias("region_count"), *aggregates)
        .filter(F.col("year_month").isNotNull() | F.col("is_forecast"))
        .fillna({"year_month": "TOTAL"})
        .withColumnRenamed("year_month", "label")
        .withColumn("forecast_cpi", cpi)
    )


def build_outlook_cards(forecasts: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the dashboard's forecast cards for each region, plus an overall row with a null name.

    The overall row uses the stored national forecast, falling back to the sum of regional ones.
    """
    is_national = F.col("region_name").isNull() & (
        F.col("region_id") == NATIONAL_REGION_ID
    )
    aggregates = [
        F.coalesce(sum_where(F.col("is_national"), name), F.sum(name)).alias(name)
        for name in ("current_items", "current_cost", "forecast_items", "forecast_cost")
    ]
    card_fields = []
    for name in OUTLOOK_MEASURES:
        current = outlook_value(F.lit(name), "current")
        forecast = outlook_value(F.lit(name), "forecast")
        label = format_arrow_label(forecast.percent_above(current).rounded(1))
        card_fields += [
            forecast.rounded(2).alias(f"forecast_{name}"),
            label.alias(f"{name}_outlook"),
        ]
    return (
        outlook(forecasts)
        .join(regions, "region_id", "left")
        .withColumn("is_national", is_national)
        .filter(F.col("is_national") | F.col("region_name").isNotNull())
        .withColumn(
            "region_name",
            F.explode(F.array_distinct(F.array("region_name", F.lit(None)))),
        )
        .groupBy("region_name")
        .agg(*aggregates)
        .select("region_name", F.struct(*card_fields).alias("outlook"))
    )


def format_arrow_label(pct_change: Column) -> Column:
    """Format a rounded percentage as a dashboard card label, such as ``▲ 4.0%``."""
    arrow = F.when(pct_change < 0, "▼ ").otherwise("▲ ")
    return F.concat(arrow, F.abs(pct_change).cast("string"), F.lit("%"))


def _round_to_long(amount: str | Column) -> Column:
    return F.round(amount, 0).cast("long")
