"""Forecast job: fit the national series, or one series per key, and write the predictions."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from rxmill.functions.trend_model import TrendModel
from rxmill.operators import backtesting, forecasting
from rxmill.operators.forecasting import CHANGEPOINT_PRIORS, DEFAULT_MODEL
from rxmill.session import run_concurrently
from rxmill.sources.outputs import Output
from rxmill.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NationalReport:
    """Walk-forward MAPE (in percent) per measure, and the forecast months with their total."""

    mape: dict[str, Decimal | None]
    summary: list[Row]


@dataclass(frozen=True)
class KeyedForecastReport:
    """Series counts. ``too_short`` lists the skipped series and ``written`` holds the output."""

    series_fitted: int
    series_too_short: int
    too_short: DataFrame = field(repr=False, compare=False)
    written: DataFrame = field(repr=False, compare=False)


def national_history(staged: DataFrame) -> DataFrame:
    """Materialize the national monthly totals for reuse in fitting and backtesting."""
    return materialize(forecasting.collect_histories(staged), "national-history")


def forecast_national(
    staged: DataFrame, output: Output, model: TrendModel = DEFAULT_MODEL
) -> NationalReport:
    """Write the national forecast table, run walk-forward validation and return a summary."""
    history = national_history(staged)
    forecast_df = forecasting.build_forecast_table(history, model)

    def build_summary() -> list[Row]:
        errors = backtesting.with_smoothed_mape(
            backtesting.predict_holdout(history, model)
        )
        return forecasting.build_planning_summary(forecast_df, errors).take(
            forecasting.MONTHS_AHEAD + 1
        )

    _, summary = run_concurrently(
        staged.sparkSession, [partial(output.write, forecast_df), build_summary]
    )
    mape = {
        name: summary[0][f"mape_{name}"] if summary else None
        for name in CHANGEPOINT_PRIORS
    }
    log.info("Forecast into %s; walk-forward error in percent: %s", output.path, mape)
    for row in summary:
        log.info(
            "%s: %.3f million items, %.3f million pounds",
            row.label,
            row.items_m,
            row.cost_m,
        )
    return NationalReport(mape, summary)


def forecast_tables(
    rows: DataFrame,
    keys: Sequence[str],
    output: Output,
    model: TrendModel = DEFAULT_MODEL,
) -> KeyedForecastReport:
    """Write one forecast table per key, from rows with ``year_month``, ``items`` and ``nic``."""
    histories = forecasting.collect_histories(rows, keys)
    return _write(
        histories, lambda df: forecasting.build_forecast_table(df, model), output
    )


def forecast_series(
    rows: DataFrame,
    keys: Sequence[str],
    output: Output,
    model: TrendModel = DEFAULT_MODEL,
) -> KeyedForecastReport:
    """Write the unrounded predictions for every key and measure, one row per month.

    Intended for high-cardinality keys with about one row per month. Map-side aggregation saves
    nothing in that case, so one shuffle by key serves both the sums and collecting the histories.
    """
    histories = forecasting.split_by_measure(
        forecasting.collect_histories(rows.repartition(*keys), keys)
    )
    return _write(histories, lambda df: forecasting.forecast_series(df, model), output)


def _write(
    histories: DataFrame, predict: Callable[[DataFrame], DataFrame], output: Output
) -> KeyedForecastReport:
    observation = Observation()
    has_enough_history = forecasting.has_enough_history()
    predictions = predict(
        histories.observe(
            observation,
            F.count_if(has_enough_history).alias("series_fitted"),
            F.count_if(~has_enough_history).alias("series_too_short"),
        )
    )
    output.write(predictions)
    written_df = output.read(histories.sparkSession, predictions.schema)
    report = KeyedForecastReport(
        **observation.get,
        too_short=forecasting.too_short(histories),
        written=written_df,
    )
    level = logging.WARNING if report.series_too_short else logging.INFO
    log.log(level, "Forecast into %s: %s", output.path, report)
    return report
