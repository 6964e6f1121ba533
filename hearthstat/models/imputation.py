"""Imputation of suppressed or unpublished rents.

Each place's log rents are modelled as one draw from a shared multivariate normal distribution.
The mean is the common rent trend, and the covariance captures how places deviate from it. Both are
fitted to the incomplete series by expectation maximisation (Dempster, Laird and Rubin, 1977), and
a missing rent is imputed from its conditional mean given the place's observed rents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FIRST_YEAR, LAST_YEAR, PLACE_KEYS
from hearthstat.models.paths import (
    as_matrix,
    as_vectors,
    log_rent_vectors,
    sum_over_batches,
)
from hearthstat.sources.scratch import checkpoint_reliably

# Prior variances of ln(rent): a diffuse level, a random walk and noise. The prior is weighted as
# a few pseudo-observations (places), which regularises the model when there is little data.
_LEVEL_VARIANCE = 25.0
_STEP_VARIANCE = 0.02**2
_NOISE_VARIANCE = 0.01**2
_PRIOR_PLACES = 20

# Rents off their place's median by this factor or more are excluded from the fit as data errors.
_OUTLIER_FACTOR = 5.0
_MAX_PASSES = 1000
# EM has converged once the absolute change in every mean log rent, and the relative change in
# variance in every direction, fall below their respective tolerances.
_MEAN_TOLERANCE = 1e-3
_VARIANCE_TOLERANCE = 0.02


def estimate_missing_rents(
    rents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR, min_known: int = 3
) -> DataFrame:
    """Return an ``estimate`` for each missing year in places with at least ``min_known`` rents."""
    has_enough_rents = F.size(F.array_compact("log_rents")) >= min_known
    places = checkpoint_reliably(
        log_rent_vectors(rents, start, end).where(has_enough_rents)
    )
    mean, covariance = _fit_mean_and_covariance(
        places.select("log_rents"), end - start + 1
    )

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, _ = impute_missing(
                as_matrix(batch["log_rents"]), mean, covariance
            )
            yield batch.append_column("expected", as_vectors(expected))

    imputed = places.mapInArrow(
        impute_batches, f"{places.schema.toDDL()}, expected array<double>"
    )
    offset = F.col("offset")
    return (
        imputed.select(
            *PLACE_KEYS,
            "log_rents",
            F.posexplode("expected").alias("offset", "log_rent"),
        )
        .where(F.get("log_rents", offset).isNull())
        .select(
            *PLACE_KEYS,
            (start + offset).alias("year"),
            F.exp("log_rent").alias("estimate"),
        )
    )


def prior_covariance(n_years: int, trend_variance: float = 0.0) -> np.ndarray:
    """Return the prior covariance of log rents, optionally with a linear trend per place."""
    steps = np.arange(n_years)
    return (
        _LEVEL_VARIANCE
        + trend_variance * np.outer(steps, steps)
        + _STEP_VARIANCE * np.minimum.outer(steps, steps)
        + _NOISE_VARIANCE * np.eye(n_years)
    )


def impute_missing(
    log_rents: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Impute missing values and outliers; return the rows and the summed conditional covariance."""
    medians = np.take_along_axis(
        np.sort(log_rents),
        (np.isfinite(log_rents).sum(axis=1, keepdims=True) - 1) // 2,
        axis=1,
    )
    is_observed = np.abs(log_rents - medians) < np.log(_OUTLIER_FACTOR)
    deviations = np.where(is_observed, log_rents - mean, 0.0)
    precision = np.linalg.inv(covariance)
    # Per place, invert the missing years' precision submatrix, padded with ones on the diagonal.
    missing_pairs = ~is_observed[:, :, None] & ~is_observed[:, None, :]
    conditional_cov = (
        np.linalg.inv(np.where(missing_pairs, precision, np.eye(len(mean))))
        * missing_pairs
    )
    correction = np.einsum("ijk,ik->ij", conditional_cov, deviations @ precision)
    return mean + deviations - correction, conditional_cov.sum(axis=0)


def _fit_mean_and_covariance(
    places: DataFrame, n_years: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the mean and covariance of log rents by EM, with one pass over the data per iteration."""
    prior = prior_covariance(n_years)
    mean, covariance = np.zeros(n_years), prior
    for _ in range(_MAX_PASSES):
        compute_moments = partial(_expected_moments, mean=mean, covariance=covariance)
        moments = sum_over_batches(places, compute_moments, (1 + n_years, 1 + n_years))
        count = moments[0, 0]
        prev_mean = mean
        prev_covariance = covariance
        mean = moments[0, 1:] / max(count, 1)
        scatter = moments[1:, 1:] - count * np.outer(mean, mean)
        covariance = (scatter + _PRIOR_PLACES * prior) / (count + _PRIOR_PLACES)
        variance_ratios = np.linalg.eigvals(
            np.linalg.solve(prev_covariance, covariance)
        )
        mean_converged = np.abs(mean - prev_mean).max() < _MEAN_TOLERANCE
        if mean_converged and np.abs(variance_ratios - 1).max() < _VARIANCE_TOLERANCE:
            return mean, covariance
    raise ArithmeticError(f"The model of rents did not settle in {_MAX_PASSES} passes")


def _expected_moments(
    batch: pa.RecordBatch, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Sum the expected outer products of (1, log rents) over a batch of places (the E-step)."""
    expected, conditional_cov = impute_missing(
        as_matrix(batch["log_rents"]), mean, covariance
    )
    terms = np.column_stack([np.ones(len(expected)), expected])
    return terms.T @ terms + np.pad(conditional_cov, (1, 0))
