"""Queries that forecast the national, regional and per-drug series, and validate the forecasts."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.functions.trend_model import FourierSeasonality, TrendModel
from rxmill.jobs import forecast
from rxmill.operators import backtesting, forecasting, spikes
from rxmill.plans.inputs import (
    load_dated_facts,
    load_staged_rows,
    write_regional_forecast,
)
from rxmill.schemas import NATIONAL_FORECAST_SCHEMA, REGIONAL_FORECAST_SCHEMA
from rxmill.sources.outputs import Output
from rxmill.sources.scratch import new_scratch_path
from rxmill.sources.tables import read_facts_and_dimensions

REGION = ("region_id",)
REGION_AND_DRUG = ("region_id", "drug_id")


def national_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly national items, cost and cost per item used to fit the forecast."""
    monthly_df = forecasting.aggregate_monthly_totals(load_staged_rows(spark, folder))
    return monthly_df.select("year_month", "ds", "items", "nic", "cpi").orderBy("ds")


def forecast_national(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast national items, cost and cost per item 12 months ahead.

    The result includes 80% prediction intervals and the actuals.
    """
    output = Output(new_scratch_path(spark, "national-forecast"), "csv")
    forecast.forecast_national(load_staged_rows(spark, folder), output)
    return output.read(spark, NATIONAL_FORECAST_SCHEMA)


def backtest_national(spark: SparkSession, folder: str) -> DataFrame:
    """Return all national walk-forward predictions, with the smoothed MAPE of each measure."""
    history_df = forecasting.collect_histories(load_staged_rows(spark, folder))
    predictions_df = backtesting.predict_holdout(history_df).drop("margin", "naive")
    return backtesting.with_smoothed_mape(predictions_df)


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the 12-month national forecast in millions, with its total and backtest errors."""
    history_df = forecast.national_history(load_staged_rows(spark, folder))
    errors_df = backtesting.with_smoothed_mape(backtesting.predict_holdout(history_df))
    return forecasting.build_planning_summary(
        forecasting.build_forecast_table(history_df), errors_df
    )


def forecast_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 12-month forecast for each region."""
    return write_regional_forecast(spark, folder).read(spark, REGIONAL_FORECAST_SCHEMA)


def forecast_region_drug_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return fitted and forecast values per region and drug, including short and sparse series."""
    output = Output(new_scratch_path(spark, "series-forecast"))
    return forecast.forecast_series(
        load_dated_facts(spark, folder), REGION_AND_DRUG, output
    ).written


def series_too_short(spark: SparkSession, folder: str) -> DataFrame:
    """Find the region and drug series with too few observed months to forecast."""
    return forecasting.find_short_series(
        load_dated_facts(spark, folder), REGION_AND_DRUG
    )


def forecast_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's observed months plus its 12-month forecast horizon."""
    return forecasting.build_calendar(_load_regional_histories(spark, folder))


def fit_series_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend model to each region's items and return its parameters.

    These cover growth, slope change, residual noise and ten day-of-year Fourier harmonics.
    """
    model = TrendModel(season=FourierSeasonality())
    return forecasting.fit_items_coefficients(
        _load_regional_histories(spark, folder), model
    )


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split each region's months into training and test sets for every cutoff."""
    return backtesting.folds(_load_regional_histories(spark, folder))


def backtest_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's out-of-sample forecast error with a naive baseline."""
    predictions_df = backtesting.predict_holdout(
        _load_regional_histories(spark, folder)
    )
    return backtesting.compute_accuracy(predictions_df, *REGION)


def forecast_interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often holdout actuals fall within the regional 80% prediction intervals."""
    predictions_df = backtesting.predict_holdout(
        _load_regional_histories(spark, folder)
    )
    return backtesting.compute_interval_coverage(predictions_df)


def forecast_without_cost_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag months where cost spikes but items do not, and forecast cost excluding those months."""
    return spikes.forecast_without_cost_spikes(
        *read_facts_and_dimensions(spark, folder, "dates")
    )


def _load_regional_histories(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.collect_histories(load_dated_facts(spark, folder), REGION)
