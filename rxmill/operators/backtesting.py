"""Walk-forward validation: refit on data up to each cutoff, then evaluate on the following months.

Each fold is one exploded row with its own training months, so all folds of all series are fitted
in a single pass and future values cannot leak into an earlier fit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.trend_model import TrendModel
from rxmill.operators import forecasting
from rxmill.operators.forecasting import DEFAULT_MODEL, get_key_columns

SMOOTHING_WINDOW_PERCENT = 10


@dataclass(frozen=True)
class BacktestSchedule:
    """Minimum training period, spacing between cutoffs and forecast horizon, all in days."""

    initial: int = 730
    period: int = 180
    horizon: int = 180

    def cutoffs(self, dates: Column) -> Column:
        """Return the cutoffs for a date array, latest first, or null if the series is too short."""
        latest_cutoff = F.date_sub(F.array_max(dates), self.horizon)
        max_offset = F.datediff(latest_cutoff, F.array_min(dates)) - self.initial
        offsets = F.when(
            max_offset >= 0, F.sequence(F.lit(0), max_offset, F.lit(self.period))
        )
        return F.transform(offsets, lambda offset: F.date_sub(latest_cutoff, offset))


DEFAULT_SCHEDULE = BacktestSchedule()


def folds(
    histories: DataFrame, schedule: BacktestSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the train/test split of the months for each series and cutoff."""
    keys = get_key_columns(histories)
    dates = F.col("history.ds")
    days_ahead = F.datediff("ds", "cutoff")
    return (
        histories.withColumn("cutoff", F.explode(schedule.cutoffs(dates)))
        .select(*keys, "cutoff", F.explode(dates).alias("ds"))
        .filter(days_ahead <= schedule.horizon)
        .withColumn("role", F.when(days_ahead > 0, "test").otherwise("train"))
        .withColumn("horizon_days", F.when(days_ahead > 0, days_ahead))
    )


def predict_holdout(
    histories: DataFrame,
    model: TrendModel = DEFAULT_MODEL,
    schedule: BacktestSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Return holdout predictions, one row per series, measure, cutoff and test month.

    ``yhat`` and ``margin`` come from the refitted model and ``naive`` is the last training value.
    ``ape`` is the absolute percentage error of ``yhat``, null where the actual is zero.
    """
    cutoff = F.col("cutoff")
    train_months = F.filter("history", lambda month: month["ds"] <= cutoff)
    test_months = F.filter(
        "history",
        lambda month: F.datediff(month["ds"], cutoff).between(1, schedule.horizon),
    )
    forecast = model.predict(
        forecasting.build_measure_series(F.col("training")), F.col("testing.ds")
    )
    fold_keys = (*get_key_columns(histories), "measure", "cutoff")
    return (
        forecasting.split_by_measure(histories)
        .withColumn("cutoff", F.explode(schedule.cutoffs(F.col("history.ds"))))
        .withColumns({"training": train_months, "testing": test_months})
        .withColumn("naive", F.try_element_at("training", F.lit(-1))["actual"])
        .select(
            *fold_keys,
            "naive",
            F.inline(F.arrays_zip("testing", forecast.alias("predicted"))),
        )
        .select(*fold_keys, "naive", "testing.*", "predicted.*")
        .select(
            *fold_keys,
            "ds",
            F.datediff("ds", cutoff).alias("horizon_days"),
            "actual",
            F.col("value").alias("yhat"),
            _percentage_error("value").alias("ape"),
            "margin",
            "naive",
        )
    )


def with_smoothed_mape(predictions: DataFrame, *keys: str) -> DataFrame:
    """Add ``mape``, the rolling percentage error averaged over horizons, per key and measure.

    Errors are ordered by horizon. Each horizon averages its own errors, extending the window to
    shorter horizons until it covers 10% of all errors. Horizons that cannot fill it are excluded.
    """
    series_window = Window.partitionBy(*keys, "measure")
    cumulative_window = series_window.orderBy("horizon_days")
    horizon_window = cumulative_window.rangeBetween(0, 0)
    cumulative_count = F.col("reached")
    window_size = F.col("needed")
    raw_window_size = F.floor(
        F.count("ape").over(series_window) / SMOOTHING_WINDOW_PERCENT
    )
    horizon_mean = F.when(F.col("ape").isNotNull(), F.avg("ape").over(horizon_window))
    trailing_means = F.slice(
        "means_so_far", cumulative_count - window_size + 1, window_size
    )
    rolling_mean = (
        F.aggregate(trailing_means, F.lit(0.0), lambda acc, error: acc + error)
        / window_size
    )
    is_included = F.col("ape").isNotNull() & (cumulative_count >= window_size)
    mape = F.try_divide(
        F.sum("weighted").over(series_window), F.sum("weight").over(series_window)
    )
    return (
        predictions.withColumns(
            {
                "horizon_mean": horizon_mean,
                "horizon_errors": F.count("ape").over(horizon_window),
                "reached": F.count("ape").over(cumulative_window),
                "needed": F.greatest(raw_window_size, F.lit(1)),
            }
        )
        .withColumn(
            "means_so_far", F.collect_list("horizon_mean").over(cumulative_window)
        )
        .withColumn("weight", F.when(is_included, 1 / F.col("horizon_errors")))
        .withColumn("weighted", F.when(is_included, F.col("weight") * rolling_mean))
        .select(
            *predictions.columns, F.bround(mape, 2).cast("decimal(18,2)").alias("mape")
        )
    )


def compute_accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the MAPE of the model and of the naive last-value baseline per key and measure."""
    return (
        predictions.filter(F.col("actual") != 0)
        .groupBy(*keys, "measure")
        .agg(
            F.count_distinct("cutoff").alias("folds"),
            F.count("*").alias("test_points"),
            F.avg("ape").alias("mean_ape"),
            F.avg(_percentage_error("naive")).alias("naive_ape"),
        )
    )


def compute_interval_coverage(predictions: DataFrame) -> DataFrame:
    """Compute the percentage of actuals below, inside and above the prediction interval.

    Results are grouped by measure and months ahead.
    """
    residual = F.col("actual") - F.col("yhat")
    margin = F.col("margin")
    conditions = {
        "below": residual < -margin,
        "inside": F.abs(residual) <= margin,
        "above": residual > margin,
    }
    months_ahead = (
        F.ceil(F.months_between("ds", "cutoff")).cast("int").alias("months_ahead")
    )
    return predictions.groupBy("measure", months_ahead).agg(
        F.count("*").alias("test_points"),
        *(
            (100 * F.count_if(cond) / F.count("*")).alias(f"pct_{name}")
            for name, cond in conditions.items()
        ),
    )


def _percentage_error(prediction_col: str) -> Column:
    return 100 * F.try_divide(
        F.abs(F.col("actual") - F.col(prediction_col)), F.abs("actual")
    )
