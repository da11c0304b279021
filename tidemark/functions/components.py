"""Two-stage principal component analysis (PCA) of one market's days-by-features matrix.

A feature matrix holds the current proxies, followed by their lags. Stage one computes the first
principal component of all features and selects, per proxy, the column more strongly correlated with it.
Stage two computes the first component of the selected columns (Baker and Wurgler, 2006). Both need
only the correlation matrix, and accept a batch of such matrices along leading axes.
"""

from typing import NamedTuple

import numpy as np

from tidemark.functions.matrices import register_module_by_value

# Correlations or loadings within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


class TwoStageFit(NamedTuple):
    """Two-stage PCA results. Stage-one vectors have one entry per feature; fields from ``chosen`` on, one per proxy."""

    first_eigenvalue: np.ndarray
    first_loading: np.ndarray
    strength: np.ndarray
    chosen: np.ndarray
    loading: np.ndarray
    eigenvalue: np.ndarray


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the result is undefined, e.g. for a constant column."""
    quotient = numerator / np.where(denominator > 0, denominator, np.inf)
    return np.where(np.isfinite(quotient), quotient, 0.0)


def _diagonal(matrix: np.ndarray) -> np.ndarray:
    return np.diagonal(matrix, axis1=-2, axis2=-1)


def _outer_product(vector: np.ndarray) -> np.ndarray:
    return vector[..., :, None] * vector[..., None, :]


def to_correlation(
    covariance: np.ndarray, has_variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a covariance matrix to standard deviations and correlations, both exactly 0 for constant columns."""
    std = np.where(has_variance, np.sqrt(np.maximum(_diagonal(covariance), 0.0)), 0.0)
    return std, np.clip(_safe_divide(covariance, _outer_product(std)), -1.0, 1.0)


def compute_moments(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column means, population standard deviations and correlation matrix."""
    mean = matrix.mean(axis=0)
    centered = matrix - mean
    return mean, *to_correlation(
        centered.T @ centered / len(matrix), (matrix != matrix[0]).any(axis=0)
    )


def leading_component(correlation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues, descending, and the leading unit eigenvector with its largest-magnitude entry positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    has_variance = _diagonal(correlation) > 0
    leading = eigenvectors[..., -1]
    magnitude = np.abs(leading)
    max_index = np.argmax(
        magnitude >= magnitude.max(axis=-1, keepdims=True) - TIE_TOLERANCE,
        axis=-1,
        keepdims=True,
    )
    return eigenvalues[..., ::-1], np.where(
        has_variance, leading * np.sign(np.take_along_axis(leading, max_index, -1)), 0.0
    )


def fit_two_stage_pca(
    correlation: np.ndarray, takes_lag: np.ndarray | None = None
) -> TwoStageFit:
    """Fit both stages to the feature correlations. ``takes_lag``, one flag per proxy, overrides stage one's selection.

    A column's ``strength`` is its absolute correlation with the stage-one score, which equals its
    absolute loading times the square root of the eigenvalue. It is NaN for a constant column, and
    the lag is selected if either the current or the lagged strength is NaN.
    """
    num_proxies = correlation.shape[-1] // 2
    first_eigenvalues, first_loading = leading_component(correlation)
    strength = np.minimum(
        np.abs(first_loading) * np.sqrt(first_eigenvalues[..., :1]), 1.0
    )
    strength = np.where(_diagonal(correlation) > 0, strength, np.nan)
    if takes_lag is None:
        takes_lag = ~(
            strength[..., :num_proxies] >= strength[..., num_proxies:] - TIE_TOLERANCE
        )
    selected = np.arange(num_proxies) + np.where(takes_lag, num_proxies, 0)
    selected_rows = np.take_along_axis(correlation, selected[..., :, None], -2)
    eigenvalues, loading = leading_component(
        np.take_along_axis(selected_rows, selected[..., None, :], -1)
    )
    return TwoStageFit(
        first_eigenvalues.max(axis=-1),
        first_loading,
        strength,
        selected.astype(np.int32),
        loading,
        eigenvalues,
    )


MODEL_TYPE = (
    "mean ARRAY<DOUBLE>, std ARRAY<DOUBLE>, first_eigenvalue DOUBLE, first_loading ARRAY<DOUBLE>, "
    "strength ARRAY<DOUBLE>, chosen ARRAY<INT>, loading ARRAY<DOUBLE>, eigenvalue ARRAY<DOUBLE>, varying INT"
)


def model_from_moments(
    mean: np.ndarray,
    std: np.ndarray,
    correlation: np.ndarray,
    takes_lag: np.ndarray | None = None,
) -> dict:
    """Fit a model and return it as a :data:`MODEL_TYPE` value. ``varying`` counts the non-constant selected columns."""
    fit = fit_two_stage_pca(correlation, takes_lag)
    return {
        "mean": mean,
        "std": std,
        **fit._asdict(),
        "varying": np.count_nonzero(std[fit.chosen]),
    }


FITTED_TYPE = (
    f"model STRUCT<{MODEL_TYPE}>, first_scores ARRAY<DOUBLE>, scores ARRAY<DOUBLE>"
)


def fit_and_score(matrix: np.ndarray, takes_lag: np.ndarray | None = None) -> dict:
    """Fit both stages to all rows of ``matrix`` and score each row per stage. Return a :data:`FITTED_TYPE` value."""
    model = model_from_moments(*compute_moments(matrix), takes_lag)
    standardized = _safe_divide(matrix - model["mean"], model["std"])
    return {
        "model": model,
        "first_scores": (standardized * model["first_loading"]).sum(axis=1),
        "scores": (standardized[:, model["chosen"]] * model["loading"]).sum(axis=1),
    }


def fit_models_at_lags(proxies: np.ndarray, lags: list[int]) -> list[dict]:
    """Fit one two-stage model per lag, given a matrix of only the unlagged ``proxies``."""
    lagged_matrices = (
        np.pad(proxies, ((lag, 0), (0, 0)))[: len(proxies)] for lag in lags
    )
    return [
        model_from_moments(*compute_moments(np.hstack([proxies, lagged])))
        for lagged in lagged_matrices
    ]


MOMENTS_TYPE = "mean ARRAY<DOUBLE>, std ARRAY<DOUBLE>, correlation ARRAY<DOUBLE>"


def describe(matrix: np.ndarray) -> dict:
    """Return :func:`compute_moments` as a :data:`MOMENTS_TYPE` value, with correlations in row-major order."""
    mean, std, correlation = compute_moments(matrix)
    return {"mean": mean, "std": std, "correlation": correlation.ravel()}


EXPANDING_TYPE = "lagged_proxies ARRAY<INT>, sentiment ARRAY<DOUBLE>"


def expanding_scores(matrix: np.ndarray, min_rows: int) -> dict:
    """Score each row with an expanding-window fit, starting once the window has ``min_rows`` rows.

    Each row adds one outer product to the running covariance, so all fits together take linear time.
    """
    count = np.arange(1, len(matrix) + 1)[:, None]
    shifted = matrix - matrix[0]
    deviation = shifted - np.cumsum(shifted, axis=0) / count
    scatter = np.cumsum(
        _outer_product(deviation * np.sqrt(_safe_divide(count, count - 1))), axis=0
    )
    has_variance = np.logical_or.accumulate(shifted != 0)
    scored_rows = slice(min_rows - 1, None)
    std, correlation = to_correlation(
        scatter[scored_rows] / count[scored_rows, None], has_variance[scored_rows]
    )
    fit = fit_two_stage_pca(correlation)
    standardized = np.take_along_axis(
        _safe_divide(deviation[scored_rows], std), fit.chosen, -1
    )
    is_lagged = fit.chosen >= fit.chosen.shape[-1]
    return {
        "lagged_proxies": is_lagged.sum(axis=1, dtype=np.int32),
        "sentiment": (standardized * fit.loading).sum(axis=1),
    }


BOOTSTRAP_TYPE = "low ARRAY<DOUBLE>, high ARRAY<DOUBLE>, lag_share ARRAY<DOUBLE>, ratio_low DOUBLE, ratio_high DOUBLE"


def bootstrap_intervals(
    matrix: np.ndarray, seed: int, block_rows: int, resamples: int, level: float
) -> dict:
    """Compute percentile intervals for the loadings and explained variance using a circular block bootstrap.

    A component's sign is arbitrary, so each resample's sign is aligned with the full-sample fit.
    """
    num_rows, num_features = matrix.shape
    block_starts = np.random.default_rng(seed % 2**64).integers(
        num_rows, size=(resamples, -(-num_rows // block_rows), 1)
    )
    sample_indices = ((block_starts + np.arange(block_rows)) % num_rows).reshape(
        resamples, -1
    )[:, :num_rows]
    shifted = matrix[sample_indices]
    shifted -= shifted[:, :1].copy()
    second_moments = shifted.transpose(0, 2, 1) @ shifted / num_rows
    _, correlation = to_correlation(
        second_moments - _outer_product(np.full(num_rows, 1 / num_rows) @ shifted),
        _diagonal(second_moments) > 0,
    )
    fits = fit_two_stage_pca(correlation)
    alignment = fits.loading @ fit_two_stage_pca(compute_moments(matrix)[2]).loading
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    low, high = np.quantile(
        np.where(alignment[:, None] < 0, -fits.loading, fits.loading), quantiles, axis=0
    )
    spectra = fits.eigenvalue[fits.eigenvalue[:, 0] > 0]
    ratio_low, ratio_high = (
        np.quantile(spectra[:, 0] / spectra.sum(axis=1), quantiles)
        if len(spectra)
        else (None, None)
    )
    lag_share = (fits.chosen >= num_features // 2).mean(axis=0)
    return {
        "low": low,
        "high": high,
        "lag_share": lag_share,
        "ratio_low": ratio_low,
        "ratio_high": ratio_high,
    }


def rank_one_fill(matrix: np.ndarray, passes: int) -> np.ndarray:
    """Impute NaN cells with an iterative rank-one approximation. All other cells are returned as NaN.

    Columns with fewer than two distinct values are excluded, and at least two columns must remain.
    """
    estimates = np.full(matrix.shape, np.nan)
    has_variance = np.fmax.reduce(matrix) > np.fmin.reduce(matrix)
    if has_variance.sum() >= 2:
        values = matrix[:, has_variance]
        is_missing = np.isnan(values)
        mean = np.nanmean(values, axis=0)
        std = np.nanstd(values, axis=0)
        standardized = _safe_divide(values - mean, std)
        for _ in range(passes):
            component = np.linalg.eigh(standardized.T @ standardized)[1][:, -1]
            standardized = np.where(
                is_missing, standardized @ _outer_product(component), standardized
            )
        estimates[:, has_variance] = np.where(
            is_missing, standardized * std + mean, np.nan
        )
    return estimates.ravel()


register_module_by_value(__name__)
