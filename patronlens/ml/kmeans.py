"""Deterministic k-means over the full dataset.

MLlib's result depends on input partitioning, and it does not support restarts. Here, multiple
k-means++ restarts are initialized, updated and evaluated together, with one aggregation per
iteration. Sums use fixed-point arithmetic, so they are independent of row order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from patronlens.functions.expressions import literal
from patronlens.functions.numbers import round_for_comparison
from patronlens.operators.frames import derive, derive_once, project, aggregate_by
from patronlens.sources.folders import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNIT = 2.0**-40


class Clustering(NamedTuple):
    """A fitted k-means model.

    Rows are assigned to the nearest of the ``centers``; ``means`` holds each cluster's mean.
    """

    features: Sequence[str]
    centers: np.ndarray
    means: np.ndarray

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and the ``distance`` to the mean of that cluster."""
        mean_exprs = (
            f"array({', '.join(map(literal, axis))})[cluster_id]"
            for axis in self.means.T
        )
        points = derive_once(rows, _point=_point(self.features))
        coordinates = [f"_point[{axis}]" for axis in range(len(self.features))]
        return derive(
            derive_once(
                points, cluster_id=_nearest_center_expr(coordinates, self.centers)
            ).drop("_point"),
            distance=f"sqrt({_squared_distance(self.features, mean_exprs)})",
        )


def fit_kmeans(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seed: int,
    restarts: int = 8,
    tolerance: float = 1e-4,
    most_passes: int = 1000,
) -> Clustering:
    """Fit k-means to rows with a unique ``key`` and features of roughly unit scale.

    Returns the lowest-cost restart once none of its centers moves by more than ``tolerance``.
    Raises ``RuntimeError`` if that takes more than ``most_passes`` iterations. Empty clusters are
    reinitialized. With fewer than ``k`` distinct points, each point forms its own cluster.
    """
    points = materialize(
        project(rows, point=_point(features), lot=f"xxhash64({seed}, {key})")
    )
    # Uninitialized centers are set to infinity so that no row is assigned to them.
    centers = np.full((restarts, k, len(features)), np.inf)
    salts = count()
    for _ in range(most_passes):
        centers = _seed_centers(points, centers, salts)
        if not centers.size:
            origin = np.zeros((1, len(features)))
            return Clustering(features, origin, origin)
        means, costs = _advanced(points, centers)
        best = costs.argmin()
        if np.linalg.norm(means[best] - centers[best], axis=1).max() <= tolerance:
            return Clustering(features, centers[best], means[best])
        centers = means
    raise RuntimeError(f"k-means has not converged within {most_passes} passes")


def _seed_centers(
    points: DataFrame, centers: np.ndarray, salts: Iterator[int]
) -> np.ndarray:
    """Initialize missing centers by k-means++ sampling, dropping any that cannot be filled."""
    while (unseeded := np.isinf(centers[:, :, 0])).any():
        uniform = (
            f"(shiftrightunsigned(xxhash64({next(salts)}, lot), 12) + 0.5D) / {2**52}"
        )
        candidates = project(points, "point", wait=f"-ln({uniform})").mapInArrow(
            partial(_sample_center_candidates, centers),
            "start long, bid double, point array<double>",
        )
        sampled = aggregate_by(
            candidates.filter("bid > 0"),
            ["start"],
            point="max(struct(bid, point)).point",
        )
        new_centers = [
            (restart, point)
            for restart, point in sampled.collect()
            if unseeded[restart].any()
        ]
        if not new_centers:
            # Every row coincides with a center of this restart, so its cost is already minimal.
            best = unseeded.any(axis=1).argmax()
            return centers[best][None, ~unseeded[best]]
        for restart, point in new_centers:
            centers[restart, unseeded[restart].argmax()] = point
    return centers


def _advanced(points: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run one iteration of Lloyd's algorithm and return each restart's cluster means and cost."""
    sums = np.zeros((*centers.shape[:2], centers.shape[2] + 2))
    partial_sums = points.mapInArrow(
        partial(_cluster_sums, centers), "cell long, units long"
    )
    totals = aggregate_by(
        partial_sums, ["cell"], units="double(sum(CAST(units AS DECIMAL(28, 0))))"
    )
    for flat_index, total in totals.collect():
        sums.flat[flat_index] = total
    counts = sums[:, :, :1]
    costs = sums[:, :, 1]
    coordinate_sums = sums[:, :, 2:]
    means = np.divide(
        coordinate_sums, counts, out=np.full_like(centers, np.inf), where=counts > 0
    )
    return means, costs.sum(axis=1)


def _squares(
    batch: pa.RecordBatch, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's points and squared distances, indexed by restart, cluster and point."""
    points = batch["point"].flatten().to_numpy().reshape(-1, centers.shape[2])
    axes = enumerate(np.ascontiguousarray(points.T))
    return points, sum(
        (values - centers[:, :, axis, None]) ** 2 for axis, values in axes
    )


def _sample_center_candidates(
    centers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample one point per batch and restart, weighted by squared distance to the nearest center.

    Dividing each weight by an exponential variate and taking the maximum selects a row with
    probability proportional to its weight.
    """
    for batch in batches:
        _, sq_distances = _squares(batch, centers)
        priorities = (
            np.nan_to_num(sq_distances.min(axis=1), posinf=1) / batch["wait"].to_numpy()
        )
        candidates = batch["point"].take(priorities.argmax(axis=1))
        yield pa.record_batch(
            {
                "start": range(len(priorities)),
                "bid": priorities.max(axis=1),
                "point": candidates,
            }
        )


def _cluster_sums(
    centers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fixed-point row count, cost and coordinate sums for each restart and cluster."""
    for batch in batches:
        points, sq_distances = _squares(batch, centers)
        sums = np.zeros((*centers.shape[:2], centers.shape[2] + 2), np.int64)
        for restart, costs in enumerate(sq_distances):
            terms = np.column_stack([np.ones(len(points)), costs.min(axis=0), points])
            membership = costs.argmin(axis=0) == np.arange(len(costs))[:, None]
            sums[restart] = membership @ np.rint(terms / _UNIT).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(sums.size), "units": sums.ravel()})


def _point(features: Sequence[str]) -> str:
    return (
        "array("
        + ", ".join(f"double({round_for_comparison(name)})" for name in features)
        + ")"
    )


def _nearest_center_expr(features: Sequence[str], centers: np.ndarray) -> str:
    """Return SQL for the index of the nearest center."""
    candidates = (
        f"struct({_squared_distance(features, map(literal, center))} AS square, {index} AS number)"
        for index, center in enumerate(centers)
    )
    return f"array_min(array({', '.join(candidates)})).number"


def _squared_distance(features: Sequence[str], coordinates: Iterable[str]) -> str:
    pairs = zip(features, coordinates, strict=True)
    return " + ".join(f"power({name} - {coordinate}, 2)" for name, coordinate in pairs)
