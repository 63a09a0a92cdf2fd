"""Synthetic monthly time series with a known trend, changepoint and seasonality."""

from datetime import date
from decimal import Decimal

import numpy as np

from rxmill import schemas
from tests.helpers import make_df

SERIES_SCHEMA = schemas.build_schema(
    key=schemas.TEXT, year_month=schemas.TEXT, items=schemas.BIGINT, nic=schemas.MONEY
)
SEASONAL_OFFSETS = (0, -900, 600, -300, 100, 0, 200, -200, 0, 500, 100, 700)


def month_start(index):
    """Return the first day of the month ``index`` months after January 2021."""
    return date(2021 + index // 12, index % 12 + 1, 1)


def label(index):
    return month_start(index).isoformat()[:7]


def synthetic_signal(index):
    """Return the trend (falling in 2021, rising from 2022) plus the month's seasonal offset."""
    days = (month_start(index) - date(2022, 1, 1)).days
    return (
        20_000 + (3 * days if days > 0 else -10 * days) + SEASONAL_OFFSETS[index % 12]
    )


def make_series_rows(key, indexes, noise=0.0, seed=0, price=2):
    errors = np.random.default_rng(seed).normal(0, noise, len(indexes))
    items = [
        round(synthetic_signal(index) + error) for index, error in zip(indexes, errors)
    ]
    return [(key, label(i), n, Decimal(n * price)) for i, n in zip(indexes, items)]


def make_series_df(spark, rows):
    return make_df(spark, SERIES_SCHEMA, rows)
