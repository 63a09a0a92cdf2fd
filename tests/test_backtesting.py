"""Tests for walk-forward validation: fold generation, data leakage and error metrics."""

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import pytest

from rxmill.operators import backtesting, forecasting
from rxmill.plans import forecasting as queries
from rxmill.plans.inputs import load_dated_facts
from tests import planted
from tests.helpers import to_multiset


def build_histories(spark, rows):
    return forecasting.collect_histories(planted.make_series_df(spark, rows), ["key"])


def smoothed_mape(errors):
    """Compute the reference smoothed MAPE from ``(horizon, error)`` pairs, horizon by horizon."""
    by_horizon = defaultdict(list)
    for horizon, error in errors:
        if error is not None:
            by_horizon[horizon].append(error)
    window_size = max(1, sum(map(len, by_horizon.values())) // 10)
    averages = []
    for horizon, horizon_errors in by_horizon.items():
        window = list(horizon_errors)
        for shorter_horizon in sorted(
            (h for h in by_horizon if h < horizon), reverse=True
        ):
            values = by_horizon[shorter_horizon]
            window += [mean(values)] * min(len(values), window_size - len(window))
        averages += [mean(window)] if len(window) >= window_size else []
    return mean(averages) if averages else None


def test_five_year_history_yields_five_folds_of_six_test_months(spark):
    rows = planted.make_series_rows("long", range(60)) + planted.make_series_rows(
        "short", range(30)
    )
    folds = backtesting.folds(build_histories(spark, rows)).collect()
    cutoffs = ["2023-06-15", "2023-12-12", "2024-06-09", "2024-12-06", "2025-06-04"]
    assert Counter((row.key, str(row.cutoff), row.role) for row in folds) == {
        ("long", cutoff, role): size
        for fold_index, cutoff in enumerate(cutoffs)
        for role, size in (("train", 30 + 6 * fold_index), ("test", 6))
    }


def test_fold_predictions_match_forecast_made_at_cutoff(spark):
    rows = planted.make_series_rows("a", range(60), noise=300)
    cutoff = date(2024, 6, 9)
    all_folds_df = backtesting.predict_holdout(build_histories(spark, rows))
    holdout_df = all_folds_df.filter(f"cutoff = '{cutoff}'")
    train_df = build_histories(spark, [row for row in rows if row[1] <= "2024-06"])
    forecast_df = forecasting.forecast_series(forecasting.split_by_measure(train_df))
    expected_df = forecast_df.filter("is_forecast AND ds < '2025-01-01'").select(
        "measure", "ds", "yhat"
    )
    assert to_multiset(holdout_df.select("measure", "ds", "yhat")) == to_multiset(
        expected_df
    )
    assert holdout_df.count() == 18


def test_single_training_month_yields_constant_forecast(spark):
    rows = [("a", "2021-01", 10, 30), ("a", "2024-01", 0, 20), ("a", "2024-02", 8, 40)]
    scores_df = backtesting.compute_accuracy(
        backtesting.predict_holdout(build_histories(spark, rows)), "key"
    )
    assert to_multiset(scores_df.drop("key")) == to_multiset(
        [
            ("items", 1, 1, 25.0, 25.0),
            ("nic", 1, 2, 37.5, 37.5),
            ("cpi", 1, 1, 40.0, 40.0),
        ]
    )


def test_smoothed_mape_matches_reference(spark):
    rng = random.Random(2)
    errors = {
        str(size): [
            (rng.randrange(1, 25), rng.choice([None, *[rng.uniform(0, 50)] * 5]))
            for _ in range(size)
        ]
        for size in range(1, 90)
    }
    errors["unknown"] = [(5, None)]
    rows = [(measure, *error) for measure, pairs in errors.items() for error in pairs]
    errors_df = spark.createDataFrame(
        rows, "measure string, horizon_days int, ape double"
    )
    result = backtesting.with_smoothed_mape(errors_df).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(rows)
    expected = {measure: smoothed_mape(pairs) for measure, pairs in errors.items()}
    for row in result:
        actual = row.mape if row.mape is None else float(row.mape)
        assert actual == pytest.approx(expected[row.measure], abs=0.005001)


def test_national_error_metrics_are_consistent_with_predictions(spark, folder):
    rows = queries.backtest_national(spark, folder).collect()
    for row in rows:
        assert 0 < row.horizon_days == (row.ds - row.cutoff).days <= 180
        expected_ape = 100 * abs(row.yhat / row.actual - 1) if row.actual else None
        assert row.ape == pytest.approx(expected_ape)
        measure_errors = [
            (r.horizon_days, r.ape) for r in rows if r.measure == row.measure
        ]
        assert float(row.mape) == pytest.approx(
            smoothed_mape(measure_errors), abs=0.005001
        )


def test_regional_scores_aggregate_holdout_errors(spark, folder):
    histories_df = forecasting.collect_histories(
        load_dated_facts(spark, folder), ["region_id"]
    )
    months_by_region = dict(histories_df.collect())
    points_by_key = defaultdict(list)
    for row in (
        backtesting.predict_holdout(histories_df).filter("actual <> 0").collect()
    ):
        train_values = [
            month[row.measure]
            for month in months_by_region[row.region_id]
            if month.ds <= row.cutoff
        ]
        naive_forecast = float(
            [value for value in train_values if value is not None][-1]
        )
        points_by_key[row[:2]].append(
            (row.cutoff, row.ape, 100 * abs(naive_forecast / row.actual - 1))
        )
    scores = {
        row[:2]: row[2:] for row in queries.backtest_by_region(spark, folder).collect()
    }
    assert set(scores) == set(points_by_key)
    for key, points in points_by_key.items():
        cutoffs, errors, naive_errors = zip(*points)
        expected = (len(set(cutoffs)), len(points), mean(errors), mean(naive_errors))
        assert scores[key] == pytest.approx(expected)


def test_model_beats_naive_baseline_on_holdout_volume(spark, sample):
    scores = (
        queries.backtest_by_region(spark, sample).filter("measure = 'items'").collect()
    )
    assert median(row.mean_ape for row in scores) < median(
        row.naive_ape for row in scores
    )


def test_prediction_intervals_cover_most_holdout_months(spark, sample):
    coverage = queries.forecast_interval_coverage(spark, sample).collect()
    assert {row.months_ahead for row in coverage} == {1, 2, 3, 4, 5, 6}
    for row in coverage:
        assert row.pct_below + row.pct_inside + row.pct_above == pytest.approx(100)
    assert 70 < mean(row.pct_inside for row in coverage) < 90
