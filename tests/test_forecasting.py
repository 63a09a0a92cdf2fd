"""Forecast model tests: synthetic signals, optimality, interval coverage and edge cases."""

import math
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from rxmill.functions.trend_model import (
    MonthlySeasonality,
    FourierSeasonality,
    TrendModel,
)
from rxmill.jobs import forecast
from rxmill.operators import forecasting
from rxmill.plans import forecasting as queries
from rxmill.plans.forecasting_sql import NATIONAL_MONTHLY_SERIES
from rxmill.sources.outputs import Output
from tests import planted
from tests.helpers import to_multiset, fetch_sql_rows

REGION_MONTHS_SQL = """
SELECT region_id, make_date(year, month, 1), sum(items)::BIGINT, sum(nic)
FROM prescriptions JOIN dates USING (date_id) GROUP BY ALL ORDER BY 1, 2
"""


def run_forecast(spark, rows, model=forecasting.DEFAULT_MODEL):
    histories_df = forecasting.collect_histories(
        planted.make_series_df(spark, rows), ["key"]
    )
    return forecasting.forecast_series(
        forecasting.split_by_measure(histories_df), model
    )


def group_rows(rows, key_length):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_length]].append(row)
    return groups


def next_twelve_months(last_month):
    start = (last_month.year - 2021) * 12 + last_month.month
    return [planted.month_start(start + step) for step in range(12)]


def rounded_cpi(nic, items):
    cpi_4dp = (
        (nic / items).quantize(Decimal("0.0001"), ROUND_HALF_EVEN) if items else None
    )
    return cpi_4dp and cpi_4dp.quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def assert_is_forecast_table(table, history):
    """Validate the stored forecast rows of one series against its (date, items, cost) history."""
    past = [
        (f"{day:%Y-%m}", n, nic, rounded_cpi(nic, n), False) for day, n, nic in history
    ]
    future = [
        (f"{day:%Y-%m}", None, None, None, True)
        for day in next_twelve_months(history[-1][0])
    ]
    actual = [
        (r.year_month, r.actual_items, r.actual_nic, r.actual_cpi, r.is_forecast)
        for r in table
    ]
    assert to_multiset(actual) == to_multiset(
        past + future if len(history) >= 2 else []
    )
    for row in table:
        for measure in forecasting.CHANGEPOINT_PRIORS:
            lower, value, upper = (
                row[f"{measure}_{n}"] for n in ("lower", "forecast", "upper")
            )
            assert 0 <= lower <= value <= max(upper, 0)
            assert value == round(value, 2)


@pytest.mark.parametrize("season", [MonthlySeasonality(), FourierSeasonality()])
def test_recovers_synthetic_signal_with_missing_months(spark, season):
    observed = [index for index in range(60) if index % 7 != 5]
    rows = run_forecast(
        spark, planted.make_series_rows("a", observed), TrendModel(season=season)
    ).collect()
    assert len(rows) == 3 * (len(observed) + 12)
    for row in rows:
        signal = planted.synthetic_signal((row.ds.year - 2021) * 12 + row.ds.month - 1)
        expected = {"items": signal, "nic": 2 * signal, "cpi": 2}[row.measure]
        assert row.yhat == pytest.approx(expected, rel=0.003)


def test_interval_coverage_is_about_80_percent_in_and_out_of_sample(spark):
    rows = [
        row
        for n in range(300)
        for row in planted.make_series_rows(str(n), range(12, 72), 300, seed=n)
    ]
    actuals = {(key, month): items for key, month, items, _ in rows}
    fitted_df = run_forecast(spark, [row for row in rows if row[1] < "2026"]).filter(
        "measure = 'items'"
    )
    covered = defaultdict(list)
    for row in fitted_df.collect():
        actual = actuals[row.key, f"{row.ds:%Y-%m}"]
        covered[row.is_forecast].append(row.yhat_lower <= actual <= row.yhat_upper)
    assert [np.mean(covered[False]), np.mean(covered[True])] == pytest.approx(
        [0.8, 0.8], abs=0.04
    )


def test_long_series_fit_as_well_as_ols_with_month_effects(spark, folder):
    series = group_rows(queries.forecast_region_drug_series(spark, folder).collect(), 3)
    facts = fetch_sql_rows(
        folder,
        "SELECT region_id, drug_id, unnest(['items', 'nic', 'cpi']), make_date(year, month, 1),"
        " unnest([items, nic, nic / nullif(items, 0)])"
        " FROM prescriptions JOIN dates USING (date_id)",
    )
    observed = group_rows((row for row in facts if row[-1] is not None), 3)
    assert set(series) == {key for key, months in observed.items() if len(months) >= 2}
    for key, rows in series.items():
        past, expected = sorted(row for row in rows if not row.is_forecast), sorted(
            observed[key]
        )
        assert [row.ds for row in past] == [row[3] for row in expected]
        assert [row.actual for row in past] == pytest.approx(
            [row[4] for row in expected], abs=6e-5
        )
        assert sorted(row.ds for row in rows if row.is_forecast) == next_twelve_months(
            past[-1].ds
        )
        assert all(
            -math.inf < r.yhat_lower <= r.yhat <= r.yhat_upper < math.inf for r in rows
        )
        if len(past) >= 24:
            actual = np.array([row.actual for row in past])
            years = [(row.ds - past[0].ds).days / 365 for row in past]
            design = np.column_stack(
                [years, np.eye(12)[[row.ds.month - 1 for row in past]]]
            )
            ols_sse = np.sum(
                (actual - design @ np.linalg.lstsq(design, actual)[0]) ** 2
            )
            assert (
                np.sum((actual - [row.yhat for row in past]) ** 2)
                <= 1.001 * ols_sse + 1e-9
            )


def test_regional_tables_contain_actuals_and_twelve_month_forecast(spark, folder):
    tables = group_rows(queries.forecast_by_region(spark, folder).collect(), 1)
    histories = group_rows(fetch_sql_rows(folder, REGION_MONTHS_SQL), 1)
    assert set(tables) <= set(histories)
    for region, history in histories.items():
        assert_is_forecast_table(tables[region], [row[1:] for row in history])


def test_national_table_matches_summary_report(spark, folder):
    table = queries.forecast_national(spark, folder).collect()
    summary = {
        row.label: row for row in queries.forecast_report(spark, folder).collect()
    }
    history = [row[1:4] for row in fetch_sql_rows(folder, NATIONAL_MONTHLY_SERIES)]
    if not history:
        assert not table and not summary
        return
    assert_is_forecast_table(table, history)

    mapes = {
        row.measure: row.mape
        for row in queries.backtest_national(spark, folder).collect()
    }
    reported_mapes = {row[-3:] for row in summary.values()}
    assert reported_mapes == {(mapes["items"], mapes["nic"], mapes["cpi"])}
    future = [row for row in table if row.is_forecast]
    for r in future:
        amounts = (
            r.items_forecast,
            r.items_lower,
            r.items_upper,
            r.nic_forecast,
            r.nic_lower,
        )
        expected = [*(float(amount) / 1e6 for amount in amounts), float(r.cpi_forecast)]
        assert list(summary.pop(r.year_month)[1:7]) == pytest.approx(expected)
    items, cost = (
        float(sum(r[f"{n}_forecast"] for r in future)) / 1e6 for n in ("items", "nic")
    )
    (total,) = summary.values()
    assert total[:7] == pytest.approx(
        ("TOTAL/AVG", items, None, None, cost, None, cost / items)
    )


def test_coefficients_reach_brute_force_minimum(spark, folder):
    models = {
        row.region_id: row for row in queries.fit_series_models(spark, folder).collect()
    }
    histories = group_rows(fetch_sql_rows(folder, REGION_MONTHS_SQL), 1)
    assert set(models) == {
        region for (region,), months in histories.items() if len(months) >= 36
    }
    for region, model in models.items():
        days = np.array(
            [(row[1] - date(1970, 1, 1)).days for row in histories[region,]]
        )
        y = np.array([row[2] for row in histories[region,]]) / model.y_scale
        assert (model.n_months, np.abs(y).max()) == (len(y), 1)
        t, s = ((day - days[0]) / np.ptp(days) for day in (days, 18993))
        fourier = [
            f(2 * np.pi * j * days / 365.25)
            for j in range(1, 11)
            for f in (np.sin, np.cos)
        ]
        design = np.column_stack(
            [np.maximum(t - s, 0) * (0 < s < 1), t**0, t, *fourier]
        )
        weights = np.array([model.delta, model.m, model.k, *model.beta])
        min_loss, sigma = brute_force_fit(design, y)
        assert objective(design, y, weights, model.sigma) <= min_loss + 1e-5
        assert model.sigma == pytest.approx(sigma, rel=1e-3)
        assert 0 < s < 1 or model.delta == 0


PRIOR_PRECISIONS = np.array([0, 1 / 25, 1 / 25, *[1 / 100] * 20])


def objective(design, y, weights, sigma):
    nll = len(y) * np.log(sigma) + np.sum((y - design @ weights) ** 2) / (2 * sigma**2)
    return (
        nll + PRIOR_PRECISIONS @ weights**2 / 2 + abs(weights[0]) / 0.05 + 2 * sigma**2
    )


def brute_force_fit(design, y):
    """Return the best (loss, sigma) found by alternating updates of the weights and sigma.

    Tries each sign of the changepoint delta, starting from both a low and a high sigma.
    """
    results = []
    for sign in (0, 1, -1) if design[:, 0].any() else (0,):
        active = slice(0 if sign else 1, None)
        for sigma in (0.001, 1.0):
            weights = np.zeros(23)
            for _ in range(100):
                gram = design.T @ design + sigma**2 * np.diag(PRIOR_PRECISIONS)
                rhs = design.T @ y - sigma**2 * sign / 0.05 * np.eye(23)[0]
                weights[active] = np.linalg.solve(gram[active, active], rhs[active])
                sse = np.sum((y - design @ weights) ** 2)
                sigma = max(
                    0.001, math.sqrt((math.hypot(len(y), 4 * sse**0.5) - len(y)) / 8)
                )
            results.append((objective(design, y, weights, sigma), sigma))
    return min(results)


def test_handles_short_zero_item_and_declining_series(spark, tmp_path):
    rows = [
        ("single", "2021-01", 5, 5),
        *(("no items", planted.label(i), 0, 7) for i in range(3)),
        *(("one price", planted.label(i), n, 6) for i, n in enumerate([2, 0])),
        *(("falling", planted.label(i), 100 - 30 * i, 100) for i in range(4)),
    ]
    output = Output(str(tmp_path / "forecast"))
    report = forecast.forecast_tables(
        planted.make_series_df(spark, rows), ["key"], output
    )
    assert (report.series_fitted, report.series_too_short) == (3, 1)
    assert to_multiset(report.too_short) == to_multiset([("single", 1)])

    latest = {
        key: max(table)
        for (key,), table in group_rows(report.written.collect(), 1).items()
    }
    assert (latest["no items"].nic_forecast, latest["no items"].cpi_upper) == (7, 0)
    assert latest["one price"].cpi_forecast == 3
    assert latest["falling"].items_upper < latest["falling"].items_lower == 0
    assert latest["falling"].items_forecast == 0


@pytest.mark.parametrize(
    ("costs", "column"), [([1, 300_000], "cpi_upper"), ([2_000_000] * 2, "actual_cpi")]
)
def test_overflow_raises_error_with_series_key(spark, costs, column):
    rows = [("runaway", planted.label(i), 1, nic) for i, nic in enumerate(costs)]
    histories_df = forecasting.collect_histories(
        planted.make_series_df(spark, rows), ["key"]
    )
    with pytest.raises(
        SparkRuntimeException, match="cpi.* of key runaway, ds 2021-"
    ) as exc_info:
        forecasting.build_forecast_table(histories_df).select(column).collect()
    assert column in str(exc_info.value)


def test_unobserved_calendar_month_is_forecast_at_series_level(spark):
    rows = [("a", planted.label(i), 1000, 2000) for i in range(36) if i % 12 != 7]
    future = (
        run_forecast(spark, rows).filter("is_forecast AND measure = 'items'").collect()
    )
    assert [row.yhat for row in future] == pytest.approx([1000] * 12)


def test_seasonal_peak_is_consistent_across_history_lengths(spark):
    monthly_items = [1500 if index % 12 == 2 else 1000 for index in range(48)]
    lengths = (5, 11, 13, 15, 23, 24, 25, 48)
    rows = [
        (str(n), planted.label(i), monthly_items[i], 1)
        for n in lengths
        for i in range(n)
    ]
    future = (
        run_forecast(spark, rows).filter("is_forecast AND measure = 'items'").collect()
    )
    yhat = {(int(row.key), row.ds.month): row.yhat for row in future}
    for n in lengths:
        assert yhat[n, 3] - (yhat[n, 2] + yhat[n, 4]) / 2 == pytest.approx(500, abs=1)
        if n > 12:
            assert [yhat[n, month] for month in range(1, 13)] == pytest.approx(
                monthly_items[:12], abs=1
            )


def test_short_history_intervals_cover_holdout_actuals(spark, sample):
    histories = group_rows(fetch_sql_rows(sample, REGION_MONTHS_SQL), 1).values()
    long_histories = [rows for rows in histories if len(rows) > 50]
    actuals = {(row[0], row[1]): row[2] for rows in long_histories for row in rows}
    lengths = (2, 3, 6, 12, 14)
    rows = [
        (f"{n} {region}", f"{day:%Y-%m}", items, nic)
        for n in lengths
        for history in long_histories
        for region, day, items, nic in history[:n]
    ]
    covered = defaultdict(list)
    for row in (
        run_forecast(spark, rows).filter("is_forecast AND measure = 'items'").collect()
    ):
        n, region = map(int, row.key.split())
        covered[n].append(row.yhat_lower <= actuals[region, row.ds] <= row.yhat_upper)
    assert min(np.mean(covered[n]) for n in lengths) >= 0.65


def test_fit_is_independent_of_other_series_in_batch(spark):
    target_rows = planted.make_series_rows("a", range(40), noise=200)
    other_rows = [
        row
        for n in range(2, 60)
        for row in planted.make_series_rows(str(n), range(n), 200, seed=n)
    ]
    batched_df = run_forecast(spark, other_rows + target_rows).filter("key = 'a'")
    assert to_multiset(batched_df) == to_multiset(run_forecast(spark, target_rows))
