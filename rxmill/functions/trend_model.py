"""Forecast model: a piecewise linear trend with one known changepoint, plus yearly seasonality.

Following Taylor and Letham, "Forecasting at Scale" (2018), time ``t`` is scaled to [0, 1] over a
series' history, values are divided by their maximum absolute value, and

    y = m + k * t + delta * max(t - s, 0) + season(beta) + noise(sigma)

The fit is the posterior mode (MAP estimate), with a Laplace prior on the slope change ``delta`` and
normal or flat priors on the rest. The same procedure applies to series of any length. The model is
a column function over one array per series: Spark groups and distributes the series, and each task
fits a whole Arrow batch at a time.
"""

import math
from dataclasses import dataclass, field
from datetime import date
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rxmill.schemas import build_schema

# Standard deviations of the priors, and the search range for the noise level.
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0
NOISE_PRIOR_SCALE = 0.5
NOISE_RANGE = (0.001, 1.0)

# Prior standard deviation of a series around its linear trend, relative to the series' scale.
PRIOR_SPREAD = 0.1

_PARAMETERS = ("m", "k", "delta", "sigma")
_FIT_FIELDS = (
    "first_day",
    "span_days",
    "y_scale",
    "delta",
    "sigma",
    "spare",
    "misfit",
    "noise",
)
_COEFFICIENTS_SCHEMA = build_schema(
    **dict.fromkeys(_PARAMETERS, DoubleType()), beta=ArrayType(DoubleType())
)
_PREDICTION_SCHEMA = build_schema(value=DoubleType(), margin=DoubleType())
_SOLVER_BATCH_SIZE = 512
_SEARCH_GRID_SIZES = (48, 12, 12, 12, 12)


class MonthlySeasonality:
    """Seasonality with a separate effect for each calendar month.

    Intercept and slope have flat priors, so the effects capture only what the trend cannot. They
    average zero over the observed months, and an unobserved month has no seasonal effect.
    """

    priors = (math.inf, math.inf, *[SEASONALITY_PRIOR_SCALE] * 12)

    def basis(self, epoch_days: np.ndarray) -> np.ndarray:
        """One-hot encode the calendar month of each epoch day."""
        return np.eye(12)[
            epoch_days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12
        ]


class FourierSeasonality:
    """Fourier seasonality of order 10 with a 365.25-day period, as in the paper."""

    priors = (TREND_PRIOR_SCALE, TREND_PRIOR_SCALE, *[SEASONALITY_PRIOR_SCALE] * 20)

    def basis(self, epoch_days: np.ndarray) -> np.ndarray:
        """Return the interleaved sine and cosine terms of each harmonic for each epoch day."""
        angle = 2 * np.pi * epoch_days[..., None] / 365.25 * np.arange(1, 11)
        return np.stack([np.sin(angle), np.cos(angle)], axis=-1).reshape(
            *epoch_days.shape, 20
        )


@dataclass(frozen=True)
class TimeSeries:
    """Model input: an array of ascending dates, an array of values and the changepoint prior scale.

    Null values are ignored. A series with one value predicts that value; an empty one predicts zero.
    """

    days: Column
    values: Column
    bend_prior: Column | float

    def arguments(self) -> list[Column]:
        """Return the three fields as columns of the types the UDFs expect."""
        return [self.days, self.values.cast("array<double>"), F.lit(self.bend_prior)]


@dataclass(frozen=True)
class TrendModel:
    """Model configuration. On monthly data, month effects overfit less than Fourier terms."""

    changepoint: date = date(2022, 1, 1)
    season: MonthlySeasonality | FourierSeasonality = field(
        default_factory=MonthlySeasonality
    )
    interval_width: float = 0.8

    def coefficients(self, series: TimeSeries) -> Column:
        """Return a struct of fitted ``m``, ``k``, ``delta``, ``sigma`` and seasonal ``beta``."""

        @F.arrow_udf(_COEFFICIENTS_SCHEMA)
        def fit_trend(days: pa.Array, values: pa.Array, prior: pa.Array) -> pa.Array:
            fits = self._fit_batch(days, values, prior.to_numpy())
            trend = fits["weights"][:, :2]
            seasonal = fits["weights"][:, 2:]
            beta = _build_list_array(
                seasonal.ravel(), np.full(len(fits), seasonal.shape[1])
            )
            parameters = [
                column.copy() for column in (*trend.T, fits["delta"], fits["sigma"])
            ]
            return pa.StructArray.from_arrays(
                [*parameters, beta], _COEFFICIENTS_SCHEMA.names
            )

        return fit_trend(*series.arguments())

    def predict(self, series: TimeSeries, prediction_dates: Column) -> Column:
        """Predict the ``value`` and interval half-width (``margin``) for each date in an array."""

        @F.arrow_udf(ArrayType(_PREDICTION_SCHEMA))
        def predict_trend(
            days: pa.Array, values: pa.Array, prior: pa.Array, target_days: pa.Array
        ) -> pa.Array:
            fits = self._fit_batch(days, values, prior.to_numpy())
            columns = self._evaluate(
                fits, _get_parent_indices(target_days), _to_epoch_days(target_days)
            )
            predictions = pa.StructArray.from_arrays(columns, _PREDICTION_SCHEMA.names)
            return _build_list_array(
                predictions, target_days.value_lengths().to_numpy()
            )

        return predict_trend(*series.arguments(), prediction_dates)

    def _days_since_bend(self, epoch_days: np.ndarray) -> np.ndarray:
        return epoch_days - (self.changepoint - date(1970, 1, 1)).days

    def _fit_batch(
        self, days: pa.Array, values: pa.Array, delta_prior: np.ndarray
    ) -> np.ndarray:
        """Return one fit per series. Series of equal length are stacked and solved together."""
        flat_values = values.flatten().to_numpy(zero_copy_only=False)
        is_observed = ~np.isnan(flat_values)
        epoch_days = _to_epoch_days(days)[is_observed]
        flat_values = flat_values[is_observed]
        lengths = np.bincount(
            _get_parent_indices(values)[is_observed], minlength=len(values)
        )
        offsets = lengths.cumsum() - lengths

        fits = self._blank_fits(len(values))
        for n in np.unique(lengths[lengths > 0]):
            series_idx = np.flatnonzero(lengths == n)
            for batch_idx in np.array_split(
                series_idx, math.ceil(len(series_idx) / _SOLVER_BATCH_SIZE)
            ):
                obs_idx = offsets[batch_idx, None] + np.arange(n)
                fits[batch_idx] = self._fit_stack(
                    epoch_days[obs_idx], flat_values[obs_idx], delta_prior[batch_idx]
                )
        return fits

    def _blank_fits(self, num_series: int) -> np.ndarray:
        scalar_fields = [(name, float) for name in _FIT_FIELDS]
        num_weights = len(self.season.priors)
        array_fields = [
            ("weights", float, num_weights),
            ("errors", float, (num_weights + 1, num_weights + 1)),
        ]
        fits = np.zeros(num_series, scalar_fields + array_fields)
        fits["span_days"] = 1
        return fits

    def _fit_stack(
        self, epoch_days: np.ndarray, values: np.ndarray, delta_prior: np.ndarray
    ) -> np.ndarray:
        num_series, n = values.shape
        first_day = epoch_days[:, :1]
        since_changepoint = self._days_since_bend(epoch_days)
        span = np.maximum(epoch_days[:, -1:] - first_day, 1)
        y_scale = np.abs(values).max(axis=1, keepdims=True)
        y = values / np.where(y_scale > 0, y_scale, 1)
        t = (epoch_days - first_day) / span
        hinge = np.maximum(since_changepoint, 0) / span * (since_changepoint[:, :1] < 0)

        design = self._design(t, epoch_days)
        priors = np.array(self.season.priors)

        # Project the flat-prior columns out of the others, then fit them to the remaining residual.
        is_flat = np.isinf(priors)
        flat_pinv = np.linalg.pinv(design[..., is_flat])
        residualized = np.dstack([design[..., ~is_flat] * priors[~is_flat], hinge, y])
        flat_coefs = flat_pinv @ residualized
        residualized -= design[..., is_flat] @ flat_coefs
        scaled_weights, delta, sigma, effective_dof = _fit_posterior_mode(
            residualized[..., :-2],
            residualized[..., -2],
            residualized[..., -1],
            delta_prior,
        )
        residual_coefs = np.column_stack(
            [-scaled_weights, -delta, np.ones(num_series)]
        )[..., None]

        fits = self._blank_fits(num_series)
        fits["weights"][:, is_flat] = (flat_coefs @ residual_coefs)[..., 0]
        fits["weights"][:, ~is_flat] = scaled_weights * priors[~is_flat]
        fits["first_day"], fits["span_days"] = first_day[:, 0], span[:, 0]
        fits["y_scale"], fits["delta"], fits["sigma"] = y_scale[:, 0], delta, sigma

        # Noise cannot be estimated without residual degrees of freedom. In that case, split the
        # variance around the linear trend equally between noise and seasonality.
        detrended = y[..., None] - design[..., :2] @ fits["weights"][:, :2, None]
        half_variance = (
            (np.square(detrended).sum(axis=(1, 2)) + PRIOR_SPREAD**2)
            / max(n - 1, 1)
            / 2
        )
        rss = np.maximum(
            np.square(residualized @ residual_coefs).sum(axis=(1, 2)),
            n * NOISE_RANGE[0] ** 2,
        )
        residual_dof = np.maximum(n - is_flat.sum() - effective_dof - (delta != 0), 0)
        dof_deficit = np.maximum(1 - residual_dof, 0)
        fits["misfit"] = rss / n + dof_deficit * half_variance
        fits["noise"] = (rss + dof_deficit * half_variance) / (
            residual_dof + dof_deficit
        )
        fits["spare"] = residual_dof + dof_deficit * n

        delta_variance = 2 * delta_prior**2
        ridge = np.column_stack(
            [(sigma[:, None] / priors) ** 2, sigma**2 / delta_variance]
        )
        weight_variance = np.column_stack(
            [*[half_variance] * len(priors), delta_variance * hinge.any(axis=1)]
        )
        fits["errors"] = _compute_weight_covariance(
            np.dstack([design, hinge]), ridge, fits["noise"], weight_variance
        )
        return fits

    def _design(self, t: np.ndarray, epoch_days: np.ndarray) -> np.ndarray:
        trend_basis = np.stack([np.ones_like(t), t], axis=-1)
        return np.concatenate([trend_basis, self.season.basis(epoch_days)], axis=-1)

    def _evaluate(
        self, fits: np.ndarray, series_idx: np.ndarray, epoch_days: np.ndarray
    ) -> list[np.ndarray]:
        """Return the predicted value and margin for each day, using the fit at ``series_idx``.

        In-sample margins are based on the mean squared error. Forecast margins combine noise,
        parameter uncertainty and possible future changepoints. Intervals are computed analytically
        rather than simulated, so results are deterministic.
        """
        first_day, span, y_scale, delta, _, residual_dof, mse, noise_variance = (
            fits[f][series_idx] for f in _FIT_FIELDS
        )
        t = (epoch_days - first_day) / span
        design = self._design(t, epoch_days)
        hinge = np.maximum(self._days_since_bend(epoch_days), 0) / span
        y_hat = (
            np.einsum("ij,ij->i", design, fits["weights"][series_idx]) + delta * hinge
        )

        is_future = t > 1
        variance = (noise_variance + 2 * delta**2 * (t - 1) ** 3 / 3)[is_future]
        design, series_idx = (
            np.column_stack([design[is_future], hinge[is_future]]),
            series_idx[is_future],
        )
        for col_idx, column in enumerate(design.T):
            variance += column * np.einsum(
                "ij,ij->i", design, fits["errors"][series_idx, col_idx]
            )
        z = NormalDist().inv_cdf(0.5 + self.interval_width / 2)
        margin = z * np.sqrt(mse)
        margin[is_future] = _student_t_quantile(
            z, np.maximum(residual_dof[is_future], 1)
        ) * np.sqrt(variance)
        return [y_hat * y_scale, margin * y_scale]


def _to_epoch_days(days: pa.Array) -> np.ndarray:
    return days.flatten().cast(pa.int32()).to_numpy()


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def _build_list_array(elements: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), elements
    )


def _student_t_quantile(z: float, dof: np.ndarray) -> np.ndarray:
    """Approximate the Student's t quantile from a normal quantile (Cornish-Fisher expansion)."""
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def _compute_weight_covariance(
    design: np.ndarray,
    ridge: np.ndarray,
    noise_variance: np.ndarray,
    weight_variance: np.ndarray,
) -> np.ndarray:
    """Compute the error covariance of ridge regression weights.

    The error comes from noise and from shrinkage bias, the part of the true weights that the data
    cannot identify. ``weight_variance`` gives the assumed variances of the true weights.
    """
    design_t = design.transpose(0, 2, 1)
    identity = np.eye(design.shape[-1])
    # A single observation leaves the slope unidentified, so add a tiny ridge penalty to all weights.
    inverse = np.linalg.inv(design_t @ design + identity * (ridge[:, None] + 1e-14))
    noise_factor = inverse @ design_t * np.sqrt(noise_variance)[:, None, None]
    bias_factor = inverse * (ridge * np.sqrt(weight_variance))[:, None]
    return sum(
        factor @ factor.transpose(0, 2, 1) for factor in (noise_factor, bias_factor)
    )


def _fit_posterior_mode(
    design: np.ndarray, hinge: np.ndarray, y: np.ndarray, delta_prior: np.ndarray
):
    """Return MAP weights, delta, sigma and effective degrees of freedom for a batch of series.

    The weights have standard normal priors. For a fixed sigma, they are a ridge solution and delta
    is found by soft thresholding, both cheap in the eigenbasis of the Gram matrix. Sigma is then
    found by coarse-to-fine grid search, which avoids local minima and convergence failures.
    """
    design_t = design.transpose(0, 2, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(design_t @ design)
    targets = np.dstack([y, hinge])
    projected = eigenvectors.transpose(0, 2, 1) @ (design_t @ targets)
    left, right = [0, 0, 1], [0, 1, 1]
    inner_products = (targets[..., left] * targets[..., right]).sum(
        axis=1, keepdims=True
    )
    projected_products = projected[..., left] * projected[..., right]

    series_idx = np.arange(len(y))
    low, high = (np.full(len(y), math.log(bound)) for bound in NOISE_RANGE)
    for grid_size in _SEARCH_GRID_SIZES:
        log_sigma = low[:, None] + (high - low)[:, None] * np.linspace(0, 1, grid_size)
        variance = np.exp(2 * log_sigma)
        shrinkage = 1 / (eigenvalues[:, None, :] + variance[..., None])
        yy, yh, hh = np.moveaxis(
            (inner_products - shrinkage @ projected_products) / variance[..., None],
            -1,
            0,
        )
        thresholded = np.sign(yh) * np.maximum(np.abs(yh) - 1 / delta_prior[:, None], 0)
        delta = np.divide(thresholded, hh, out=np.zeros_like(thresholded), where=hh > 0)
        loss = (
            y.shape[1] * log_sigma
            + (yy - delta * thresholded + variance / NOISE_PRIOR_SCALE**2) / 2
        )
        best_idx = loss.argmin(axis=1)
        low = log_sigma[series_idx, np.maximum(best_idx - 1, 0)]
        high = log_sigma[series_idx, np.minimum(best_idx + 1, grid_size - 1)]

    delta = delta[series_idx, best_idx]
    shrinkage = shrinkage[series_idx, best_idx]
    projected_residual = projected[..., 0] - delta[:, None] * projected[..., 1]
    weights = (eigenvectors @ (shrinkage * projected_residual)[..., None])[..., 0]
    sigma = np.clip(np.exp(log_sigma[series_idx, best_idx]), *NOISE_RANGE)
    return weights, delta, sigma, (eigenvalues * shrinkage).sum(axis=1)
