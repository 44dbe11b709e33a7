"""An isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Each tree is fitted in a task on its own small sample. The model size does not grow with the
dataset, and rows are scored in Arrow batches.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.operators.frames import derive, project

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Defaults recommended by the original paper, regardless of dataset size.
TREES, ROWS_PER_TREE = 100, 256

_TREE_SCHEMA = "tree bigint, feature array<int>, cut array<double>, path array<double>"


class Forest(NamedTuple):
    """Complete binary trees as arrays, one row per tree; node n has children 2n and 2n + 1.

    A point goes right if its ``feature`` exceeds the node's split threshold, ``cut``. Thresholds
    below an early leaf are infinite, so every traversal takes the same number of steps. ``path``
    holds each leaf's path length, normalized by the expected length for a tree of that size.
    """

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]; points that are easier to isolate score higher."""
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.feature, self.cut, self.path, strict=True
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(len(path_lengths).bit_length() - 1):
                node = 2 * node + (
                    points[row_indices, features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node - len(path_lengths)]
        return 2.0 ** (-total_path_length / max(len(self.path), 1))

    def score_column(self, features: Sequence[str]) -> Column:
        def score_batch(*columns: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.column_stack(columns)))

        return F.pandas_udf(score_batch, "double")(*features)


def fit_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 0,
) -> Forest:
    """Fit ``trees`` trees, each on its own uniform sample of rows. ``key`` must be unique.

    Each tree uses the ``rows_per_tree`` rows with the lowest hash of tree id and row key, or all
    rows if there are fewer. Small samples are intentional: they make anomalies easier to isolate.
    """
    point_expr = f"array({', '.join(features)})"
    candidates = project(
        df,
        point=f"CAST({point_expr} AS ARRAY<DOUBLE>)",
        lots=f"transform(sequence(1, {trees}), tree -> xxhash64({seed}, tree, {key}))",
    ).mapInArrow(
        partial(_select_sample_candidates, rows_per_tree),
        "tree long, lot long, point array<double>",
    )
    rank_expr = "row_number() OVER (PARTITION BY tree ORDER BY lot, point)"
    samples = derive(candidates, place=rank_expr).where(f"place <= {rows_per_tree}")

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        arrays = _grow_tree(
            np.stack(sample["point"]), np.random.default_rng([seed, tree_id])
        )
        return pd.DataFrame([(tree_id, *arrays)])

    fitted_trees = sorted(
        samples.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
    )
    return Forest(
        *(np.array([tree[name] for tree in fitted_trees]) for name in Forest._fields)
    )


def _select_sample_candidates(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``size`` lowest-hash rows per tree from each batch, including ties."""
    for batch in batches:
        hashes = batch["lots"].flatten().to_numpy().reshape(batch.num_rows, -1)
        kth = min(size, len(hashes)) - 1
        rows, tree_ids = np.nonzero(hashes <= np.partition(hashes, kth, axis=0)[kth])
        yield pa.record_batch(
            {
                "tree": tree_ids,
                "lot": hashes[rows, tree_ids],
                "point": batch["point"].take(rows),
            }
        )


def _expected_path_length(num_rows: int) -> float:
    """Return the average unsuccessful search depth in a random binary tree of ``num_rows`` rows."""
    if num_rows <= 2:
        return num_rows - 1
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    height = (len(sample) - 1).bit_length()
    features = np.zeros(2**height, np.int32)
    thresholds = np.full(2**height, np.inf)
    path_lengths = np.zeros(2**height)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        mins = points.min(axis=0)
        maxs = points.max(axis=0)
        splittable = np.flatnonzero(maxs > mins)
        if depth == height or not splittable.size:
            path_lengths[(node << (height - depth)) - len(path_lengths)] = (
                depth + _expected_path_length(len(points))
            )
            continue
        features[node] = feature = splittable[rng.integers(splittable.size)]
        threshold = rng.uniform(mins[feature], maxs[feature])
        thresholds[node] = threshold if threshold < maxs[feature] else mins[feature]
        right = points[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, points[~right]),
            (2 * node + 1, depth + 1, points[right]),
        ]
    return (
        features,
        thresholds,
        path_lengths / max(_expected_path_length(len(sample)), 1),
    )
