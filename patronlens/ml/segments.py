"""Cluster customers on the segmentation features and map the clusters to business segments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, days_before
from patronlens.functions.expressions import literal
from patronlens.functions.numbers import money_sum
from patronlens.ml.kmeans import fit_kmeans
from patronlens.models import features
from patronlens.models.catalog import Models
from patronlens.operators.frames import (
    create_literal_df,
    derive,
    project,
    aggregate_by,
    union_all,
)
from patronlens.quality.checks import validate_scaled_features
from patronlens.quality.custom import SEGMENT_COUNT
from patronlens.session import run_concurrently
from patronlens.sources.readers import read_segments
from patronlens.sources.store import PRODUCTION, Store, Table

LABELS_TABLE = "customer_segments"

_PROFILE_COLUMNS = """
    customer_value_score churn_risk_score recency_days total_orders discount_ratio
    cart_abandon_rate sessions_last_30d
""".split()
_SCORE_COLUMNS = _PROFILE_COLUMNS[:2]

# Retaining all members in their previous segment offsets this distance from its score bounds.
_CONTINUITY_WEIGHT = 1000


def cluster_customers(customers: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` to materialized rows with the ten scaled features.

    Features that are null or outside [0, 1] fail validation, as they would distort every distance.
    """
    feature_columns = features.SEGMENTATION_NORMS
    validate_scaled_features(customers, feature_columns)
    return fit_kmeans(
        customers, "customer_id", feature_columns, SEGMENT_COUNT, seed
    ).assign(customers)


def customer_segments_kmeans(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Cluster the active customers into six behavioural segments and store the labels."""
    labels = _cluster_active_customers(Models(spark, data_dir, as_of)).select(
        "customer_id", "cluster_id", "distance"
    )
    return (
        Store.at(spark, store_dir)
        .schema("ML", environment)
        .table(LABELS_TABLE)
        .replace(labels)
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the size, revenue and average behaviour of each cluster."""
    mean_exprs = {f"avg_{name}": f"avg({name})" for name in _PROFILE_COLUMNS}
    clusters = aggregate_by(
        _cluster_active_customers(Models(spark, data_dir, as_of), *_PROFILE_COLUMNS),
        ["cluster_id"],
        customers="count(*)",
        total_revenue=money_sum("total_revenue"),
        **mean_exprs,
    )
    # Unpartitioned windows are safe here: there is only one row per cluster.
    return clusters.selectExpr(
        "cluster_id",
        "row_number() OVER (ORDER BY avg_customer_value_score DESC, cluster_id) AS value_rank",
        "customers",
        "customers / sum(customers) OVER () AS customer_share",
        "total_revenue",
        *mean_exprs,
    )


def name_learned_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 2,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Map the clusters of each of the last ``days`` daily runs to names from the segment table.

    Returns one row per run and cluster. ``kept_share`` is the share of members that were in the
    same segment in the previous run; it is null for the first run. Each run's customer assignments
    are stored, and stored runs are not recomputed. ``named_segments`` holds the run with the latest
    date, regardless of execution order.
    """
    ml_schema = Store.at(spark, store_dir).schema("ML", environment)
    runs_table = ml_schema.table("named_segment_runs")
    current_table = ml_schema.table("named_segments")
    segments = read_segments(spark, data_dir)
    runs = [days_before(as_of, offset) for offset in reversed(range(days))]
    assignments_by_run = {
        run: runs_table.read_labelled(_format_run_date(run)) for run in runs
    }
    missing_runs = [run for run in runs if assignments_by_run[run] is None]
    clusterings = run_concurrently(
        spark,
        lambda run: _cluster_active_customers(
            Models(spark, data_dir, run, replay=True), *_SCORE_COLUMNS
        ),
        missing_runs,
    )
    for run, clustered in zip(missing_runs, clusterings, strict=True):
        assignments_by_run[run] = store_named_clusters(
            runs_table, clustered, segments, run
        )
    latest_label = max(write.label for write in runs_table.writes())
    if not current_table.writes(latest_label):
        current_table.replace(runs_table.read_labelled(latest_label), latest_label)

    retention_rate = "count_if(previous_id = segment_id) / count(*)"
    metrics = {
        "customers": "count(*)",
        **{f"avg_{name}": f"avg({name})" for name in _SCORE_COLUMNS},
        "kept_share": f"IF(count(previous_id) > 0, {retention_rate}, NULL)",
    }
    group_keys = ["run_date", "cluster_id", "segment_id"]
    segment_columns = ["segment_name", "recommended_action", "activation_channels"]
    return (
        aggregate_by(union_all(assignments_by_run.values()), group_keys, **metrics)
        .join(segments.select("segment_id", *segment_columns), "segment_id", "left")
        .select(*group_keys, *segment_columns, *metrics)
    )


def store_named_clusters(
    table: Table, clustered: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign each cluster to a distinct segment and append the customer assignments to ``table``.

    Cluster ids are not stable across runs, so the assignment maximizes the share of each cluster
    that stays in its segment from the most recent earlier run. Where that is not decisive, it
    prefers the segment whose bounds are closest to the cluster's mean scores.
    """
    members = clustered.select("customer_id", "cluster_id", *_SCORE_COLUMNS)
    earlier_labels = [
        write.label for write in table.writes() if write.label < _format_run_date(as_of)
    ]
    if earlier_labels:
        previous_run = table.read_labelled(max(earlier_labels))
        previous_segments = project(
            previous_run, "customer_id", previous_id="segment_id"
        )
        members = members.join(previous_segments, "customer_id", "left")
    else:
        members = derive(members, previous_id="bigint(NULL)")

    assignment = find_best_assignment(_score_assignments(members, segments))
    assignment_df = create_literal_df(
        table.spark, "cluster_id int, segment_id bigint", assignment.items()
    )
    assigned_members = derive(
        members.join(assignment_df, "cluster_id", "left"),
        run_date=literal(as_of.date()),
    )
    return table.append(assigned_members, _format_run_date(as_of))


def find_best_assignment(scores: Mapping[tuple[int, int], float]) -> dict[int, int]:
    """Assign as many clusters as possible to distinct segments, maximizing the total score.

    Uses dynamic programming over the segments, keeping the best assignment per subset of clusters.
    """
    best: dict[frozenset[int], tuple[float, dict[int, int]]] = {frozenset(): (0.0, {})}
    for segment in sorted({segment for _, segment in scores}):
        candidate_clusters = sorted(
            cluster for cluster, segment_id in scores if segment_id == segment
        )
        for assigned, (total, assignment) in list(best.items()):
            for cluster in (c for c in candidate_clusters if c not in assigned):
                new_total = total + scores[cluster, segment]
                if (
                    assigned | {cluster} not in best
                    or new_total > best[assigned | {cluster}][0]
                ):
                    best[assigned | {cluster}] = (
                        new_total,
                        {**assignment, cluster: segment},
                    )
    return max(best.values(), key=lambda solution: (len(solution[1]), solution[0]))[1]


def _format_run_date(run: datetime) -> str:
    return f"{run:%Y%m%d}"


def _score_assignments(
    members: DataFrame, segments: DataFrame
) -> dict[tuple[int, int], float]:
    """Score cluster-segment pairs. An optimal assignment needs only the top six per cluster."""
    transitions = aggregate_by(
        members,
        ["cluster_id", "previous_id"],
        customers="count(*)",
        value="sum(customer_value_score)",
        churn="sum(churn_risk_score)",
    )
    candidate_pairs = derive(
        segments.drop("cluster_id"),
        cluster_id=f"explode(sequence(0, {SEGMENT_COUNT - 1}))",
    )
    bound_columns = ["value_score_min", "value_score_max", "churn_risk_max"]
    pair_metrics = aggregate_by(
        transitions.join(candidate_pairs, "cluster_id"),
        ["cluster_id", "segment_id", *bound_columns],
        kept="sum(IF(previous_id = segment_id, customers, 0)) / sum(customers)",
        value="sum(value) / sum(customers)",
        churn="sum(churn) / sum(customers)",
    )
    distance = (
        "hypot(value - (value_score_min + value_score_max) / 2, "
        "greatest(churn - churn_risk_max, 0))"
    )
    # Squaring the distance favours several close matches over one good and one very poor match.
    scored = derive(
        pair_metrics,
        merit=f"round({_CONTINUITY_WEIGHT**2} * kept - power({distance}, 2), 6)",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY cluster_id ORDER BY merit DESC, segment_id)"
    )
    top_pairs = (
        derive(scored, place=rank_expr).filter(f"place <= {SEGMENT_COUNT}").collect()
    )
    return {(row.cluster_id, row.segment_id): row.merit for row in top_pairs}


def _cluster_active_customers(models: Models, *columns: str) -> DataFrame:
    """Cluster the active customers, reading only the required profile columns."""
    required_columns = list(
        dict.fromkeys([*features.SEGMENTATION_NORM_INPUT, *columns])
    )
    return cluster_customers(
        features.with_segmentation_norms(models.profile(required_columns, reused=True))
    )
