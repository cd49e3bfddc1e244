"""Executor-side solver that fits model coefficients for batches of short monthly series.

The model is the additive model of Taylor and Letham, "Forecasting at Scale" (2018). Small slope changes have a
Laplace prior, so most shrink to zero. The prior has a heavier tail, so that a clear changepoint is neither shrunk
nor spread over many months. The MAP estimate is computed by iteratively reweighted ridge regression.

Series of equal length are solved together as a stack of small matrices. The solver is deterministic and runs a
fixed number of iterations, so the fit of a series never depends on the other series in its batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DAYS_PER_YEAR = 365.25

# Slopes are per day and changepoints are days since the first month. Harmonic k has k cycles a year.
COEFFICIENTS_SCHEMA = """
    level double, slope double, changepoints array<double>, slope_changes array<double>,
    sines array<double>, cosines array<double>,
    y_scale double, noise_sd double, level_sd double, slope_sd double, slope_drift double
"""

_SERIES_PER_BATCH = 256
_TERMS_PER_MONTH = 0.6
_MIN_REGULARIZATION = 1e-6
_EPSILON = 1e-10


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters that control model flexibility. Short series get fewer terms to prevent overfitting.

    Attributes:
        max_changepoints: maximum number of months at which the slope may change.
        changepoint_range: leading fraction of the history over which candidate changepoints are spread.
        changepoint_scale: prior scale of slope changes, with history length and largest value normalised to 1. On
            simulated series with up to two changepoints, 0.1 to 0.15 forecast best, and 0.15 detects more of them.
        max_scale_in_noise: caps that scale at this multiple of the noise standard deviation, so that small
            fluctuations in a smooth series are not fitted as changepoints.
        max_harmonics: maximum Fourier order of the yearly seasonality; monthly data cannot resolve more than six.
        season_damping: ridge penalty on the first harmonic, growing with the square of the frequency.
        steps: number of reweighting iterations.
    """

    max_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_scale: float = 0.15
    max_scale_in_noise: float = 2.0
    max_harmonics: int = 6
    season_damping: float = 0.1
    steps: int = 30

    def bend_scale(self, noise_variance: np.ndarray) -> np.ndarray:
        return np.minimum(
            self.changepoint_scale, self.max_scale_in_noise * np.sqrt(noise_variance)
        )


def fit_batches(
    batches: Iterator[pa.RecordBatch], settings: ModelSettings
) -> Iterator[pa.RecordBatch]:
    """Append the ``COEFFICIENTS_SCHEMA`` columns to each row. ``history`` must hold two or more sorted (ds, y)."""
    for batch in batches:
        lengths = pc.list_value_length(batch["history"]).to_numpy()
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            for start in range(0, len(row_indices), _SERIES_PER_BATCH):
                chunk = batch.take(row_indices[start : start + _SERIES_PER_BATCH])
                ds, y = chunk["history"].flatten().flatten()
                days = ds.cast(pa.int32()).to_numpy().reshape(-1, length).astype(float)
                for name, values in _fit_series_batch(
                    days, y.to_numpy().reshape(-1, length), settings
                ).items():
                    chunk = chunk.append_column(name, _to_arrow(values))
                yield chunk


def _to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to an Arrow array, or a matrix to a list array without its masked entries."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.r_[0, np.ma.count(values, axis=1).cumsum()].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.ma.compressed(values))


def _fit_series_batch(
    days: np.ndarray, y: np.ndarray, settings: ModelSettings
) -> dict[str, np.ndarray]:
    """Fit one model per row of ``days`` (since the Unix epoch) and ``y``."""
    n_months = y.shape[1]
    span_days = days[:, -1] - days[:, 0]
    y_scale = np.abs(y).max(axis=1)
    time = (days - days[:, :1]) / span_days[:, None]
    target = y / np.maximum(y_scale, _EPSILON)[:, None]

    harmonics = np.arange(1, min(settings.max_harmonics, (n_months - 2) // 4) + 1)
    angles = 2 * np.pi / DAYS_PER_YEAR * days[:, :, None] * harmonics
    base_design = np.dstack([np.ones_like(time), time, np.sin(angles), np.cos(angles)])
    seasonal_penalty = np.diag(np.r_[0, 0, harmonics, harmonics] ** 2)

    max_changepoint_idx = max(int(n_months * settings.changepoint_range) - 1, 0)
    n_changepoints = min(
        settings.max_changepoints,
        max_changepoint_idx,
        max(int(n_months * _TERMS_PER_MONTH) - base_design.shape[2], 0),
    )
    changepoint_idx = (
        np.linspace(0, max_changepoint_idx, n_changepoints + 1).round().astype(int)[1:]
    )
    hinges = np.maximum(time[:, :, None] - time[:, None, changepoint_idx], 0)

    # Regress the linear trend and seasonality out of the target and every hinge feature once, so that only the
    # slope changes (deltas) need iterating. Seasonality is damped afterwards; damping it here would let the
    # slope changes absorb part of it.
    _, base_residuals, base_dof = _fit_ridge(
        base_design, np.dstack([target, hinges]), _MIN_REGULARIZATION * seasonal_penalty
    )
    deltas, dof = _fit_slope_changes(hinges, base_residuals, base_dof, settings)
    weights, residuals, _ = _fit_ridge(
        base_design,
        target[:, :, None] - hinges @ deltas,
        settings.season_damping * seasonal_penalty,
    )
    weights = weights[:, :, 0] * y_scale[:, None]

    # A two-point fit leaves no residuals to estimate the noise from, so fall back to the standard deviation of y.
    noise_sd = (
        np.sqrt(_residual_variance(residuals, dof)) * y_scale
        if n_months > 2
        else y.std(axis=1)
    )
    slope_changes = deltas[:, :, 0] * (y_scale / span_days)[:, None]
    mean_abs_change = np.abs(slope_changes).sum(axis=1) / max(n_changepoints, 1)
    return {
        "level": weights[:, 0],
        "slope": weights[:, 1] / span_days,
        "changepoints": np.ma.masked_where(
            slope_changes == 0, days[:, changepoint_idx] - days[:, :1]
        ),
        "slope_changes": np.ma.masked_equal(slope_changes, 0),
        "sines": weights[:, 2 : 2 + len(harmonics)],
        "cosines": weights[:, 2 + len(harmonics) :],
        "y_scale": y_scale,
        "noise_sd": noise_sd,
        "level_sd": noise_sd * np.sqrt(dof / n_months),
        "slope_sd": noise_sd / np.sqrt(n_months * days.var(axis=1)),
        "slope_drift": 2 * mean_abs_change**2 * n_changepoints / span_days,
    }


def _fit_ridge(
    design: np.ndarray, targets: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit a ridge regression and return its weights, residuals and effective degrees of freedom."""
    gram = design.mT @ design
    inverse = np.linalg.inv(gram + penalty)
    weights = inverse @ (design.mT @ targets)
    return weights, targets - design @ weights, (inverse * gram).sum(axis=(1, 2))


def _residual_variance(residuals: np.ndarray, dof: np.ndarray) -> np.ndarray:
    return (residuals**2).sum(axis=(1, 2)) / np.maximum(residuals.shape[1] - dof, 1)


def _fit_slope_changes(
    hinges: np.ndarray,
    base_residuals: np.ndarray,
    base_dof: np.ndarray,
    settings: ModelSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated slope changes and the effective degrees of freedom of the full model."""
    target_residuals = base_residuals[:, :, :1]
    hinge_residuals = base_residuals[:, :, 1:]
    moments = hinges.mT @ target_residuals
    all_deltas = np.zeros_like(moments)
    all_dof = base_dof.copy()
    # Skip series where no hinge feature's moment exceeds the Laplace (L1) penalty: a linear trend is already optimal.
    noise_variance = _residual_variance(target_residuals, base_dof) + _EPSILON
    active = np.abs(moments).max(
        axis=(1, 2), initial=0
    ) > noise_variance / settings.bend_scale(noise_variance)

    target_residuals = target_residuals[active]
    hinge_residuals = hinge_residuals[active]
    moments = moments[active]
    base_dof = base_dof[active]
    gram = hinges[active].mT @ hinge_residuals
    deltas = np.ones_like(moments)
    residuals = target_residuals
    dof = base_dof
    for _ in range(settings.steps):
        noise_variance = _residual_variance(residuals, dof)[:, None, None] + _EPSILON
        # A Gaussian prior with this variance applies the same shrinkage to each slope change as the actual prior.
        prior_variance = (
            settings.bend_scale(noise_variance) * np.abs(deltas)
            + settings.changepoint_scale * deltas**2
        )
        ridge_penalty = noise_variance / (prior_variance + _EPSILON**2)
        inverse = np.linalg.inv(gram + ridge_penalty * np.eye(hinges.shape[2]))
        deltas = inverse @ moments
        residuals = target_residuals - hinge_residuals @ deltas
        dof = base_dof + (inverse * gram).sum(axis=(1, 2))
    all_deltas[active], all_dof[active] = deltas, dof
    return all_deltas, all_dof
