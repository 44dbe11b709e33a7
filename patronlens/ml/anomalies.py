"""Unsupervised risk scores for anomalous payment behaviour that the fraud rules do not cover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF
from patronlens.ml.isolation import ROWS_PER_TREE, TREES, fit_forest
from patronlens.models.catalog import Models
from patronlens.models.features import FRAUD_NORMS
from patronlens.operators.frames import select_in_order, derive
from patronlens.operators.joins import lookup_join
from patronlens.operators.running import cumulative_counts
from patronlens.quality.checks import validate_scaled_features
from patronlens.sources.folders import materialize
from patronlens.sources.store import PRODUCTION, Store

SCORES_TABLE = "fraud_anomaly_scores"

_PASSTHROUGH_COLUMNS = ("fraud_signal_count", "risk_tier")


def score_anomalies(
    fraud_features: DataFrame,
    trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 0,
) -> DataFrame:
    """Score and rank all rows of the fraud feature table; equal scores share a rank.

    Raises an error if any feature is null or outside [0, 1].
    """
    feature_cols = list(FRAUD_NORMS)
    customers = materialize(
        fraud_features.select("customer_id", *_PASSTHROUGH_COLUMNS, *feature_cols)
    )
    validate_scaled_features(customers, feature_cols)
    forest = fit_forest(
        customers, "customer_id", feature_cols, trees, rows_per_tree, seed
    )
    scored = materialize(
        customers.select(
            "customer_id",
            *_PASSTHROUGH_COLUMNS,
            forest.score_column(feature_cols).alias("anomaly_score"),
        )
    )
    with_sort_key = derive(scored, highest_first="-anomaly_score")
    return select_in_order(
        lookup_join(
            with_sort_key,
            cumulative_counts(with_sort_key, [], "highest_first"),
            "highest_first",
        ),
        ["customer_id", "anomaly_score", "anomaly_rank", *_PASSTHROUGH_COLUMNS],
        anomaly_rank="rows_below + 1",
    )


def fraud_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    environment: str = PRODUCTION,
    trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Score every customer's payment behaviour with an isolation forest and store the scores.

    Each of the ``trees`` is trained on its own sample of ``rows_per_tree`` customers.
    """
    features = Models(spark, data_dir, as_of)["feat_fraud_behavior"]
    table = Store.at(spark, store_dir).schema("ML", environment).table(SCORES_TABLE)
    return table.replace(score_anomalies(features, trees, rows_per_tree))
