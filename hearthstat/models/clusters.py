"""Rental market segmentation using k-means on rent paths.

A single random initialisation often ends in a poor local optimum, so many restarts run together,
sharing every pass over the data. Each is initialised with k-means++ and refined with Lloyd's
algorithm on all paths. ``centroids`` has shape (restarts, clusters, steps), with NaN for centroids
that are not yet initialised.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS
from hearthstat.models.paths import as_matrix, sum_over_batches
from hearthstat.sources.scratch import checkpoint_reliably

_SCHEMA = "area string, sub_area string, cluster int, distance double"
_MAX_PASSES = 500
# A restart has converged once at most this fraction of places is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.01


def cluster_paths(
    paths: DataFrame, n_clusters: int = 5, n_restarts: int = 32
) -> DataFrame:
    """Return each place's ``cluster`` and the ``distance`` from its path to the cluster mean.

    No cluster is empty as long as there are at least ``n_clusters`` distinct paths.
    """
    paths = checkpoint_reliably(paths)
    distinct_paths = paths.select("path").distinct().take(n_clusters)
    if not distinct_paths:
        return paths.sparkSession.createDataFrame([], _SCHEMA)
    empty_centroids = np.full(
        (n_restarts, len(distinct_paths), len(distinct_paths[0]["path"])), np.nan
    )
    centroids, means = _fit_best_restart(paths, empty_centroids)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["path"])
            labels = _squared_distances(matrix, centroids).argmin(axis=1)
            distances = np.linalg.norm(matrix - means[labels], axis=1)
            places = {name: batch[name] for name in PLACE_KEYS}
            yield pa.record_batch(
                {**places, "cluster": np.int32(labels), "distance": distances}
            )

    return paths.mapInArrow(assign_clusters, _SCHEMA)


def _fit_best_restart(
    paths: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run all restarts to convergence; return the lowest-cost one's centroids and cluster means."""
    prev_centroids = np.full_like(centroids, np.nan)
    results = []
    for iteration in range(_MAX_PASSES):
        needs_init = np.isnan(centroids).any(axis=(1, 2))
        if needs_init.any():
            centroids[needs_init] = _sample_next_centroid(
                paths, centroids[needs_init], iteration
            )
            prev_centroids[needs_init] = np.nan
            continue
        means, reassigned_fraction, costs = _run_lloyd_iteration(
            paths, centroids, prev_centroids
        )
        converged = reassigned_fraction <= _CONVERGENCE_TOLERANCE
        results += zip(
            costs[converged],
            prev_centroids[converged],
            centroids[converged],
            strict=True,
        )
        prev_centroids = centroids[~converged]
        centroids = means[~converged]
        if not len(centroids):
            # Round the cost to ignore floating-point noise from the partition summation order.
            return min(results, key=lambda result: float(f"{result[0]:.8e}"))[1:]
    raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes")


def _sample_next_centroid(
    paths: DataFrame, centroids: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one more centroid per restart, weighted by squared distance to the nearest centroid.

    Each place draws an exponential sampling key with its weight as the rate, and the smallest key
    is selected. Draws come from a hash of the place, so the result is independent of partitioning.
    """
    uniform_draws = F.transform(
        F.sequence(F.lit(1), F.lit(len(centroids))),
        lambda restart: (
            F.pmod(F.xxhash64(restart, F.lit(seed), *PLACE_KEYS), 2**52) + 1
        )
        / 2**52,
    )

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, exp_draws = (
                as_matrix(batch["path"]),
                -np.log(as_matrix(batch["lots"])).T,
            )
            sq_distances = np.array(
                [_squared_distances(matrix, c).min(axis=1) for c in centroids]
            )
            weights = np.where(np.isfinite(sq_distances), sq_distances, 1.0)
            keys = np.divide(
                exp_draws,
                weights,
                out=np.full_like(exp_draws, np.inf),
                where=weights > 0,
            )
            candidates = batch["path"].take(keys.argmin(axis=1))
            restarts = np.arange(len(centroids))
            yield pa.record_batch(
                {"start": restarts, "time": keys.min(axis=1), "path": candidates}
            )

    sampled_paths = (
        paths.select("path", uniform_draws.alias("lots"))
        .mapInArrow(sample_candidates, "start bigint, time double, path array<double>")
        .groupBy("start")
        .agg(F.min(F.struct("time", "path"))["path"])
    )
    new_centroids = centroids.copy()
    for restart, path in sampled_paths.collect():
        new_centroids[restart, np.isnan(centroids[restart, :, 0]).argmax()] = path
    return new_centroids


def _run_lloyd_iteration(
    paths: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one iteration of Lloyd's algorithm for every restart.

    ``centroids`` are the means of the clusters defined by ``prev_centroids``. Returns the mean of
    the paths assigned to each centroid (NaN for an empty cluster), the fraction of places that were
    reassigned (1 without previous centroids), and the cost of the previous clustering.
    """
    n_restarts, n_clusters, n_steps = centroids.shape

    def aggregate_restart(
        matrix: np.ndarray, current: np.ndarray, previous: np.ndarray
    ) -> np.ndarray:
        sq_distances = _squared_distances(matrix, current)
        labels = sq_distances.argmin(axis=1)
        prev_labels = _squared_distances(matrix, previous).argmin(1)
        is_reassigned = (labels != prev_labels) | np.isnan(previous).any()
        costs = sq_distances[np.arange(len(matrix)), prev_labels]
        terms = np.column_stack([np.ones(len(matrix)), is_reassigned, costs, matrix])
        return np.eye(n_clusters)[labels].T @ terms

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch["path"])
        return np.array(
            [
                aggregate_restart(matrix, *pair)
                for pair in zip(centroids, prev_centroids)
            ]
        )

    sums = sum_over_batches(
        paths.select("path"), aggregate_batch, (n_restarts, n_clusters, 3 + n_steps)
    )
    n_places, n_reassigned, costs = sums[:, :, :3].sum(axis=1).T
    cluster_sizes = np.where(sums[:, :, :1] > 0, sums[:, :, :1], np.nan)
    return sums[:, :, 3:] / cluster_sizes, n_reassigned / n_places, costs


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return one restart's squared point-to-centroid distances; inf for uninitialised centroids."""
    differences = points[:, None, :] - centroids
    sq_distances = np.einsum("ijk,ijk->ij", differences, differences)
    return np.where(np.isnan(sq_distances), np.inf, sq_distances)
