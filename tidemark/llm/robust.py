"""Minimum covariance determinant (MCD) estimation for many groups at once, without subsampling.

Implements Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator",
Technometrics 41(3), 1999, with two deterministic initial estimates. A concentration step (C-step) replaces an estimate
with the mean and covariance of the rows nearest to it. Each step is one aggregation: moments are summed into narrow
distance bins ("shells"), and each group then sums its innermost shells. The per-group update only sees these aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    inline_outer,
    isnotnull,
    lit,
    log1p,
    min_by,
    percentile,
    rint,
    stddev_pop,
    struct,
)

from tidemark.llm.joins import broadcast_or_salted_join
from tidemark.llm.scratch import ScratchSpace
from tidemark.llm.tasks import Columns, map_groups

_SHELLS_PER_E_FOLD = 32
_REWEIGHTING_QUANTILE = 0.975
_MODEL_SCHEMA = "group LONG, start INT, center ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_determinant DOUBLE, gain DOUBLE"


def chi_square_cdf(value: float, freedom: int) -> float:
    """Return the chi-square CDF at ``value`` for ``freedom`` degrees of freedom."""
    half = value / 2
    tail = math.erfc(math.sqrt(half)) if freedom % 2 else 0.0
    powers = np.arange(freedom % 2 / 2, freedom / 2)
    return (
        1
        - tail
        - sum(
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )
    )


@cache
def chi_square_quantile(share: float, freedom: int) -> float:
    """Invert :func:`chi_square_cdf` at probability ``share`` using bisection."""
    low, high = 0.0, 200.0 + 10 * freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, freedom) < share else (low, mid)
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column ``vector`` from column ``model``, or NULL if either is NULL."""
    deviations = [
        col("vector")[index] - col("model.center")[index] for index in range(dimensions)
    ]
    weights = iter(
        col("model.whitening")[index]
        for index in range(dimensions * (dimensions + 1) // 2)
    )
    return sum(
        F.pow(sum(next(weights) * dev for dev in deviations[: row + 1]), 2)
        for row in range(dimensions)
    )


def fit_mcd(
    points: DataFrame,
    min_scales: Sequence[float],
    scratch: ScratchSpace,
    support: float = 0.6,
    tolerance: float = 0.01,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a reweighted MCD ``model`` for each ``group`` (a long) with at least ``min_rows`` finite ``vector`` rows.

    ``points`` must be materialized. The estimate uses the ``support`` fraction of a group's rows, so the remainder may
    be outliers. The squares of ``min_scales`` are added to the variances to keep the covariance invertible when a
    feature is constant. A group converges once a step lowers its log-determinant by no more than ``tolerance``. Each
    model holds a ``center`` and the lower triangle of a ``whitening`` matrix.
    """
    if not 0.5 <= support < 1 or min(min_scales) <= 0 or tolerance <= 0:
        raise ValueError("Need 0.5 <= support < 1, and positive spreads and tolerance.")
    estimator = _McdEstimator(np.array(min_scales, float), support)
    dimensions = len(min_scales)
    model = struct("center", "whitening").alias("model")
    shell = ceil(log1p(squared_distance(dimensions)) * _SHELLS_PER_E_FOLD).alias(
        "shell"
    )
    # Prepend a constant 1 so that the pairwise products also yield the row count and the sums.
    terms = [lit(1.0), *(col("vector")[index] for index in range(dimensions))]
    moments = array(
        *(
            F.sum(terms[row] * terms[column])
            for row, column in _lower_triangle_indices(len(terms))
        )
    ).alias("moments")

    def update_models(models: DataFrame, update_func: Callable) -> DataFrame:
        joined = broadcast_or_salted_join(
            points,
            models.select("group", "start", "log_determinant", model),
            "group",
            spread_by="vector",
        )
        shells = (
            joined.filter(isnotnull("start"))
            .groupBy("group", "start", "log_determinant", shell)
            .agg(moments)
        )
        return scratch.table(
            map_groups(shells, ["group", "start"], update_func, _MODEL_SCHEMA)
        )

    active = scratch.table(_starts(points, min_scales, min_rows))
    converged = None
    while converged is None or not active.isEmpty():
        models = update_models(active, estimator.concentrate)
        active = models.filter(col("gain") > tolerance)
        newly_converged = models.filter(col("gain") <= tolerance)
        converged = (
            newly_converged if converged is None else converged.union(newly_converged)
        )

    best = converged.groupBy("group").agg(
        min_by(struct("*"), struct("log_determinant", "start")).alias("best")
    )
    return update_models(
        scratch.table(best.select("best.*")), estimator.reweight
    ).select("group", model)


def _starts(points: DataFrame, min_scales: Sequence[float], min_rows: int) -> DataFrame:
    """Build two initial estimates per group: median with normalized IQR, and mean with standard deviation.

    Values are quantized first because an exact percentile keeps a count for each distinct value.
    """
    robust, classical = [], []
    for index, min_scale in enumerate(min_scales):
        quantized = rint(col("vector")[index] * (8 / min_scale)) * (min_scale / 8)
        quartiles = percentile(quantized, [0.25, 0.5, 0.75])
        robust.append((quartiles[1], (quartiles[2] - quartiles[0]) / 1.349 + min_scale))
        classical.append(
            (F.round(avg(quantized), 9), F.round(stddev_pop(quantized), 9) + min_scale)
        )

    def build_model(start_id: int, estimates: list[tuple[Column, Column]]) -> Column:
        whitening = [
            1 / estimates[row][1] if row == column else lit(0.0)
            for row, column in _lower_triangle_indices(len(estimates))
        ]
        center = array(*(center for center, _ in estimates))
        return struct(
            lit(start_id).alias("start"),
            center.alias("center"),
            array(*whitening).alias("whitening"),
        )

    initial_models = array(build_model(0, robust), build_model(1, classical)).alias(
        "both"
    )
    groups = (
        points.groupBy("group")
        .agg(count("*").alias("rows"), initial_models)
        .filter(col("rows") >= min_rows)
    )
    return groups.select("group", inline_outer("both")).withColumn(
        "log_determinant", lit(math.inf)
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(size) for column in range(row + 1)]


@dataclass(frozen=True)
class _McdEstimator:
    least_spreads: np.ndarray
    support: float

    def concentrate(self, shells: pa.Table) -> Iterator[Columns]:
        """Refit on the nearest ``support`` fraction of rows (a C-step). The boundary shell gets a partial weight."""
        moments = _extract_moments(shells.sort_by("shell"))
        counts = moments[:, 0]
        weights = ((self.support * counts.sum() - np.cumsum(counts)) / counts + 1).clip(
            0, 1
        )
        yield self._model(shells, weights @ moments, self.support)

    def reweight(self, shells: pa.Table) -> Iterator[Columns]:
        """Refit on all rows that the raw estimate does not flag as outliers, which gives a far less noisy model."""
        cutoff = (
            math.log1p(
                chi_square_quantile(_REWEIGHTING_QUANTILE, len(self.least_spreads))
            )
            * _SHELLS_PER_E_FOLD
        )
        shell_ids = shells["shell"].to_numpy()
        yield self._model(
            shells,
            (shell_ids <= max(cutoff, shell_ids.min())) @ _extract_moments(shells),
            _REWEIGHTING_QUANTILE,
        )

    def _model(self, shells: pa.Table, moments: np.ndarray, share: float) -> Columns:
        dimensions = len(self.least_spreads)
        means = np.zeros((dimensions + 1, dimensions + 1))
        means[np.tril_indices(dimensions + 1)] = moments / moments[0]
        means += np.tril(means, -1).T
        center = means[0, 1:]
        # Consistency correction: truncating a normal sample to its central ``share`` scales the covariance by this factor.
        shrinkage = (
            chi_square_cdf(chi_square_quantile(share, dimensions), dimensions + 2)
            / share
        )
        covariance = (means[1:, 1:] - np.outer(center, center)) / shrinkage + np.diag(
            self.least_spreads**2
        )
        cholesky_factor = np.linalg.cholesky(covariance)
        log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
        return {
            "group": shells["group"][:1],
            "start": shells["start"][:1],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor)[np.tril_indices(dimensions)]],
            "log_determinant": [log_determinant],
            "gain": [shells["log_determinant"][0].as_py() - log_determinant],
        }


def _extract_moments(shells: pa.Table) -> np.ndarray:
    return (
        shells["moments"].combine_chunks().flatten().to_numpy().reshape(len(shells), -1)
    )
