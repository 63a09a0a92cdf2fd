"""Forecast any number of monthly time series in parallel.

``collect_histories`` collects each key's months into one array. Its size is bounded by the number
of months, not by the data volume. Every later step is a projection or an explode, so no further
shuffle is needed.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxmill.functions import months
from rxmill.functions.ratios import unit_cost
from rxmill.functions.trend_model import TimeSeries, TrendModel
from rxmill.operators import totals
from rxmill.schemas import MONEY, UNIT_COST

# Changepoint prior scales: volume trends change gradually, while prices can shift sharply.
CHANGEPOINT_PRIORS = {"items": 0.05, "nic": 0.30, "cpi": 0.30}
STORAGE_TYPES = {"items": MONEY, "nic": MONEY, "cpi": UNIT_COST}

MONTHS_AHEAD = 12
MIN_HISTORY_MONTHS = 2
DEFAULT_MODEL = TrendModel()
TOTAL_LABEL = "TOTAL/AVG"


def aggregate_monthly_totals(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate items, cost and cost per item by key and ``year_month``, adding a ``ds`` date."""
    return totals.sum_by(df, *keys, "year_month").withColumns(
        {
            "cpi": unit_cost("nic", "items", 4, precision=22, half_even=True),
            "ds": months.first_day(F.col("year_month")),
        }
    )


def collect_histories(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect each key's monthly totals into a sorted ``history`` array, without filling gaps."""
    month_struct = F.struct("ds", *CHANGEPOINT_PRIORS)
    monthly = aggregate_monthly_totals(df, keys)
    return monthly.groupBy(*keys).agg(
        F.sort_array(F.collect_list(month_struct)).alias("history")
    )


def get_key_columns(histories: DataFrame) -> list[str]:
    """Return the key columns of a ``collect_histories`` or ``split_by_measure`` result."""
    return [name for name in histories.columns if name != "history"]


def split_by_measure(histories: DataFrame) -> DataFrame:
    """Split histories into one series of ``ds`` and ``actual`` per ``measure``, dropping nulls."""

    def observations(measure: str) -> Column:
        non_null = F.filter("history", lambda month: month[measure].isNotNull())
        return F.transform(
            non_null,
            lambda month: F.struct(
                month["ds"].alias("ds"), _cast_actual(month[measure])
            ),
        )

    series = [
        F.struct(F.lit(m).alias("measure"), observations(m).alias("history"))
        for m in CHANGEPOINT_PRIORS
    ]
    return histories.select(*get_key_columns(histories), F.inline(F.array(*series)))


def build_measure_series(observations: Column) -> TimeSeries:
    """Build a series from observations on a ``split_by_measure`` row, with its measure's prior."""
    priors = F.create_map(
        *(F.lit(x) for pair in CHANGEPOINT_PRIORS.items() for x in pair)
    )
    return TimeSeries(
        observations["ds"], observations["actual"], priors[F.col("measure")]
    )


def build_field_series(name: str, changepoint_prior: float) -> TimeSeries:
    """Build a series from one ``history`` field of a ``collect_histories`` row."""
    return TimeSeries(F.col("history.ds"), F.col("history")[name], changepoint_prior)


def has_enough_history() -> Column:
    """Check whether a history has enough months to fit a trend."""
    return F.size("history") >= MIN_HISTORY_MONTHS


def too_short(histories: DataFrame) -> DataFrame:
    """Return the histories or series that are too short to forecast, with their month counts."""
    short_series = histories.filter(~has_enough_history())
    return short_series.select(
        *get_key_columns(histories), F.size("history").alias("observed_months")
    )


def find_short_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ``too_short`` series by counting months instead of collecting them into arrays."""
    non_null_counts = (
        F.count(measure).alias(measure) for measure in CHANGEPOINT_PRIORS
    )
    counts = aggregate_monthly_totals(df, keys).groupBy(*keys).agg(*non_null_counts)
    unpivoted = counts.unpivot(
        [*keys], [*CHANGEPOINT_PRIORS], "measure", "observed_months"
    )
    short_series = unpivoted.filter(F.col("observed_months") < MIN_HISTORY_MONTHS)
    return short_series.withColumn(
        "observed_months", F.col("observed_months").cast("int")
    )


def build_calendar(histories: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Return one row per key for each observed month and each month in the forecast horizon."""
    return _explode_months(histories, _calendar_dates(months_ahead)).drop("month")


def predict_months(
    histories: DataFrame,
    model: TrendModel,
    months_ahead: int = MONTHS_AHEAD,
    **named_series: TimeSeries,
) -> DataFrame:
    """Predict each named series over the ``build_calendar`` months of every long enough history.

    ``month`` holds the observed values, and is null for future months.
    """
    dates = _calendar_dates(months_ahead)
    predictions = (
        model.predict(series, dates).alias(name)
        for name, series in named_series.items()
    )
    return _explode_months(histories.filter(has_enough_history()), dates, *predictions)


def forecast_series(
    measure_series: DataFrame,
    model: TrendModel = DEFAULT_MODEL,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Return unclipped fitted and forecast values, with intervals, per ``split_by_measure`` row."""
    predictions = predict_months(
        measure_series, model, months_ahead, fit=build_measure_series(F.col("history"))
    )
    yhat = F.col("fit.value")
    margin = F.col("fit.margin")
    return predictions.select(
        *get_key_columns(measure_series),
        "ds",
        "month.actual",
        yhat.alias("yhat"),
        (yhat - margin).alias("yhat_lower"),
        (yhat + margin).alias("yhat_upper"),
        "is_forecast",
    )


def build_forecast_table(
    histories: DataFrame,
    model: TrendModel = DEFAULT_MODEL,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Build one row per key and month with the actuals and all three forecasts, cast for storage.

    Cost per item is modelled as a separate series, not derived from the other two.
    """
    series = {
        measure: build_field_series(measure, prior)
        for measure, prior in CHANGEPOINT_PRIORS.items()
    }
    keys = get_key_columns(histories)
    return predict_months(histories, model, months_ahead, **series).select(
        *keys,
        months.date_to_label(F.col("ds")).alias("year_month"),
        F.col("month.items").alias("actual_items"),
        F.col("month.nic").alias("actual_nic"),
        _cast_for_storage(F.bround("month.cpi", 2), "actual_cpi", UNIT_COST, keys),
        *(
            column
            for name in series
            for column in to_storage_columns(name, STORAGE_TYPES[name], keys)
        ),
        "is_forecast",
    )


def to_storage_columns(
    prediction_col: str, dtype: DecimalType, keys: Sequence[str] = ()
) -> list[Column]:
    """Split a prediction into forecast, lower and upper columns, rounded half-even to two places.

    The forecast and lower bound are clipped at zero, so only the upper bound can be negative. A
    value that overflows ``dtype`` raises an error identifying the series by its keys.
    """
    value = F.col(prediction_col)["value"]
    margin = F.col(prediction_col)["margin"]
    zero = F.lit(0.0)
    amounts = {
        "forecast": F.greatest(value, zero),
        "lower": F.greatest(value - margin, zero),
        "upper": value + margin,
    }
    return [
        _cast_for_storage(amount, f"{prediction_col}_{name}", dtype, keys)
        for name, amount in amounts.items()
    ]


def fit_items_coefficients(
    histories: DataFrame, model: TrendModel, min_months: int = 36
) -> DataFrame:
    """Fit level, growth, changepoint, noise and seasonal terms to each long enough items series."""
    history = F.col("history")
    max_abs_items = F.greatest(
        F.array_max(history["items"]), -F.array_min(history["items"])
    )
    coefficients = model.coefficients(
        build_field_series("items", CHANGEPOINT_PRIORS["items"])
    )
    return (
        histories.filter((F.size(history) >= min_months) & (max_abs_items > 0))
        .withColumn("fitted", coefficients)
        .select(
            *get_key_columns(histories),
            F.size(history).cast("long").alias("n_months"),
            max_abs_items.alias("y_scale"),
            "fitted.*",
        )
    )


def build_planning_summary(national_forecast: DataFrame, mapes: DataFrame) -> DataFrame:
    """Return future months in millions plus a total row, each with the three validation MAPEs."""
    source_columns = {
        "items_m": "items_forecast",
        "items_lower_m": "items_lower",
        "items_upper_m": "items_upper",
        "cost_m": "nic_forecast",
        "cost_lower_m": "nic_lower",
    }
    is_month_row = F.grouping("year_month") == 0
    aggregates = {
        name: F.sum(source).cast("double") / 1e6
        for name, source in source_columns.items()
    }
    for bound in ("items_lower_m", "items_upper_m", "cost_lower_m"):
        aggregates[bound] = F.when(is_month_row, aggregates[bound])
    aggregates["cpi"] = F.when(
        is_month_row, F.max("cpi_forecast").cast("double")
    ).otherwise(F.try_divide(aggregates["cost_m"], aggregates["items_m"]))
    mape_columns = [
        F.max(F.when(F.col("measure") == measure, F.col("mape"))).alias(
            f"mape_{measure}"
        )
        for measure in CHANGEPOINT_PRIORS
    ]
    return (
        national_forecast.filter("is_forecast")
        .rollup("year_month")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("errors", mapes.agg(F.struct(*mape_columns)).scalar())
        .select(
            F.coalesce("year_month", F.lit(TOTAL_LABEL)).alias("label"),
            *aggregates,
            "errors.*",
        )
        .orderBy("label")
    )


def _cast_for_storage(
    amount: Column, name: str, dtype: DecimalType, keys: Sequence[str]
) -> Column:
    row_label = F.concat_ws(
        ", ", *(F.concat(F.lit(f"{key} "), key) for key in (*keys, "ds"))
    )
    error_message = F.format_string(
        f"{name} of %s is %s, beyond {dtype.simpleString()}", row_label, amount
    )
    hundredths = F.rint(amount * 100)
    overflows = F.abs(hundredths) >= 10.0 ** (dtype.precision - dtype.scale + 2)
    validated = F.when(overflows, F.raise_error(error_message)).otherwise(hundredths)
    return (validated.cast("long") * Decimal("0.01")).cast(dtype).alias(name)


def _calendar_dates(months_ahead: int) -> Column:
    last_date = F.array_max("history.ds")
    one_month = F.make_ym_interval(months=F.lit(1))
    horizon_dates = F.sequence(
        last_date, F.add_months(last_date, months_ahead), one_month
    )
    return F.array_union("history.ds", horizon_dates)


def _explode_months(
    histories: DataFrame, dates: Column, *aligned_arrays: Column
) -> DataFrame:
    zipped = F.arrays_zip(
        dates.alias("ds"), F.col("history").alias("month"), *aligned_arrays
    )
    exploded = histories.select(*get_key_columns(histories), F.inline(zipped))
    return exploded.withColumn("is_forecast", F.isnull("month"))


def _cast_actual(value: Column) -> Column:
    return value.cast("double").alias("actual")
