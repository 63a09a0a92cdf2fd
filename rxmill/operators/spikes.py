"""Detect transient cost spikes not explained by volume, and forecast cost with them excluded."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions import months
from rxmill.functions.trend_model import TrendModel
from rxmill.operators import forecasting, totals
from rxmill.schemas import MONEY


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for flagging a month as a cost spike.

    The month's cost must exceed the baseline cost, and its cost per item must exceed the baseline
    by both ``min_jump`` and ``noise_multiple`` times the series' median absolute month-over-month
    change. The baseline is the higher of the medians of the ``reach`` months before and after, so
    trends and permanent price changes are never flagged, nor is a month with no later data yet.
    """

    reach: int = 6
    min_jump: float = 0.10
    noise_multiple: float = 3.0


DEFAULT_RULE = SpikeRule()


def flag_cost_spikes(
    monthly: DataFrame, key: str, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``is_spike`` and ``excess_nic`` (cost above the baseline price) to monthly totals."""
    series_window = Window.partitionBy(key)
    month_window = series_window.orderBy(months.month_index(F.col("year_month")))

    def compute_baseline(measure: Column) -> Column:
        median_before = F.percentile(measure, 0.5).over(
            month_window.rangeBetween(-rule.reach, -1)
        )
        median_after = F.percentile(measure, 0.5).over(
            month_window.rangeBetween(1, rule.reach)
        )
        return F.when(
            median_before.isNotNull() & median_after.isNotNull(),
            F.greatest(median_before, median_after),
        )

    price = F.col("cpi").cast("double")
    cost = F.col("nic").cast("double")
    with_baselines = monthly.withColumns(
        {
            "usual_cpi": compute_baseline(price),
            "usual_nic": compute_baseline(cost),
            "step": F.abs(F.try_divide(price, F.lag(price).over(month_window)) - 1),
        }
    )
    threshold = F.greatest(
        F.lit(rule.min_jump), rule.noise_multiple * F.median("step").over(series_window)
    )
    is_spike = (price > F.abs("usual_cpi") * (1 + threshold)) & (
        cost > F.col("usual_nic")
    )
    excess_cost = F.when(F.col("is_spike"), cost - F.col("items") * F.col("usual_cpi"))
    flagged = with_baselines.withColumn("is_spike", is_spike.eqNullSafe(True))
    return flagged.select(
        *monthly.columns, "is_spike", excess_cost.cast(MONEY).alias("excess_nic")
    )


def forecast_without_cost_spikes(
    facts: DataFrame,
    dates: DataFrame,
    rule: SpikeRule = DEFAULT_RULE,
    model: TrendModel = forecasting.DEFAULT_MODEL,
) -> DataFrame:
    """Forecast national and regional cost, excluding spike months from the fit.

    National rows have a null ``region_id``. ``nic_forecast_with_spikes`` is the standard forecast,
    which treats part of each spike as seasonality and repeats it every year.
    """
    regional = totals.sum_by(facts, "region_id", "date_id").join(dates, "date_id")
    regional_and_national = regional.withColumn(
        "region_id", F.explode(F.array("region_id", F.lit(None)))
    )
    monthly = forecasting.aggregate_monthly_totals(regional_and_national, ["region_id"])
    month_struct = F.struct(
        "ds",
        "items",
        "nic",
        "is_spike",
        "excess_nic",
        F.when(~F.col("is_spike"), F.col("nic")).alias("regular_nic"),
    )
    flagged = flag_cost_spikes(monthly, "region_id", rule)
    histories = flagged.groupBy("region_id").agg(
        F.sort_array(F.collect_list(month_struct)).alias("history")
    )
    series_by_name = {
        name: forecasting.build_field_series(
            field, forecasting.CHANGEPOINT_PRIORS["nic"]
        )
        for name, field in (("nic", "regular_nic"), ("with_spikes", "nic"))
    }
    forecast_with_spikes, *_ = forecasting.to_storage_columns(
        "with_spikes", MONEY, ["region_id"]
    )
    return forecasting.predict_months(histories, model, **series_by_name).select(
        F.when(F.col("region_id").isNull(), "national")
        .otherwise("region")
        .alias("scope"),
        "region_id",
        months.date_to_label(F.col("ds")).alias("year_month"),
        F.col("month.items").alias("actual_items"),
        F.col("month.nic").alias("actual_nic"),
        F.col("month.is_spike").eqNullSafe(True).alias("is_spike"),
        "month.excess_nic",
        *forecasting.to_storage_columns("nic", MONEY, ["region_id"]),
        forecast_with_spikes.alias("nic_forecast_with_spikes"),
        "is_forecast",
    )
