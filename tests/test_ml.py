"""Test the ML models against brute-force results, baselines and held-out data."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest

from patronlens.ml import anomalies, churn, isolation, kmeans, recommendations, segments
from patronlens.models.catalog import Models
from patronlens.models.features import FRAUD_NORMS, SEGMENTATION_NORMS
from patronlens.operators.frames import create_literal_df
from patronlens.quality.checks import DataQualityError
from patronlens.sources.readers import read_segments
from patronlens.sources.store import Table
from tests.shops import (
    NOW,
    ago,
    customer,
    make_event,
    make_order,
    make_payment,
    make_segment,
)


def area_under_curve(positives, negatives):
    differences = np.subtract.outer(positives, negatives)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def best_cost_of_ten_starts(points):
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centers = rng.choice(points, 6, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def make_feature_df(spark, values):
    schema = ", ".join(
        ["customer_id string", *(f"{name} double" for name in SEGMENTATION_NORMS)]
    )
    return create_literal_df(
        spark, schema, [(f"c{n}", v, *[0.5] * 9) for n, v in enumerate(values)]
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    features_df = make_feature_df(spark, np.random.default_rng(2).random(300).tolist())
    original, repartitioned = (
        sorted(
            segments.cluster_customers(df).select("customer_id", "cluster_id").collect()
        )
        for df in (features_df, features_df.repartition(7))
    )
    assert original == repartitioned


def test_kmeans_finds_small_outlier_cluster_in_large_dataset(spark):
    inlier_expr = "id % 2 / 10 + id / 1e8"
    df = spark.range(60_000).selectExpr(
        "id", f"IF(id % 20000 = 7, 1D, {inlier_expr}) AS x"
    )
    by_cluster = (
        kmeans.fit_kmeans(df, "id", ["x"], 3, seed=0).assign(df).groupBy("cluster_id")
    )
    assert sorted(size for _, size in by_cluster.count().collect()) == [
        3,
        29_997,
        30_000,
    ]


def test_kmeans_reseeds_empty_cluster(spark, monkeypatch):
    def step_with_distant_centers(points, centers):
        monkeypatch.undo()
        centers[:, 0] = 99
        return kmeans._advanced(points, centers)

    monkeypatch.setattr(kmeans, "_advanced", step_with_distant_centers)
    df = spark.range(40).selectExpr("id", "id % 2 AS x")
    assert sorted(kmeans.fit_kmeans(df, "id", ["x"], 2, seed=0).means.ravel()) == [0, 1]


def test_kmeans_raises_when_not_converged(spark):
    df = spark.range(100).selectExpr("id", "id / 100 AS x")
    with pytest.raises(RuntimeError, match="not converged"):
        kmeans.fit_kmeans(df, "id", ["x"], 3, seed=0, most_passes=1)


@pytest.mark.parametrize("distinct", [0, 1, 4, 6])
def test_up_to_k_distinct_points_each_get_their_own_cluster(spark, distinct):
    values = [n / 10 for n in range(distinct)]
    rows = segments.cluster_customers(
        make_feature_df(spark, values + values[:1] * 200)
    ).collect()
    assert {row.cluster_id for row in rows} == set(range(distinct))
    assert all(row.distance < 1e-9 for row in rows)


@pytest.mark.parametrize("value", [None, 1.01])
def test_clustering_rejects_null_or_out_of_range_features(spark, value):
    with pytest.raises(DataQualityError, match="recency_norm"):
        segments.cluster_customers(make_feature_df(spark, [0.5, value]))


def test_clusters_are_named_by_score_bounds_then_by_customer_overlap(
    spark, shop, store_dir
):
    table = Table(spark, store_dir)
    catalog = read_segments(
        spark, shop(segments=[make_segment(0, 60, 100, 30), make_segment(1, 0, 40, 90)])
    )
    score_ddl = "customer_value_score double, churn_risk_score double"

    def assign_segments(as_of, *rows):
        clustered_df = create_literal_df(
            spark, f"customer_id string, cluster_id int, {score_ddl}", rows
        )
        stored_df = segments.store_named_clusters(table, clustered_df, catalog, as_of)
        return dict(stored_df.select("customer_id", "segment_id").collect())

    assert assign_segments(ago(days=1), ("a", 0, 45.0, 20.0), ("b", 1, 55.0, 20.0)) == {
        "a": 1,
        "b": 0,
    }
    assert assign_segments(NOW, ("a", 1, 56.0, 20.0), ("b", 0, 44.0, 20.0)) == {
        "a": 1,
        "b": 0,
    }


def test_most_customers_keep_their_segment_between_daily_runs(spark, sample_shop):
    rows = segments.name_learned_segments(spark, sample_shop).collect()
    today = [row for row in rows if row.run_date == NOW.date()]
    assert len({(row.run_date, row.segment_name) for row in rows}) == len(rows) == 12
    assert (
        np.average([r.kept_share for r in today], weights=[r.customers for r in today])
        > 0.8
    )


def test_backfill_does_not_overwrite_current_segments(spark, shop, store_dir):
    data_dir = shop(customers=[customer("a")], segments=[make_segment(0, 0, 100, 100)])
    segments.name_learned_segments(spark, data_dir, store_dir, NOW, days=1)
    (backfilled,) = segments.name_learned_segments(
        spark, data_dir, store_dir, ago(days=5), 1
    ).collect()
    assert backfilled.kept_share is None
    current_df = Table(spark, f"{store_dir}/ML/named_segments").read()
    assert [row.run_date for row in current_df.collect()] == [NOW.date()]


@pytest.mark.parametrize("seed", range(5))
def test_cluster_to_segment_assignment_is_optimal(seed):
    rng = Random(seed)
    scores = {
        (cluster, segment): rng.uniform(-9, 9)
        for cluster in range(4)
        for segment in range(6)
    }
    best = max(
        permutations(range(6), 4), key=lambda p: sum(map(scores.get, enumerate(p)))
    )
    assert segments.find_best_assignment(scores) == dict(enumerate(best))


@pytest.mark.parametrize("ordinary", [0, 1, 600])
def test_anomaly_scores_are_deterministic_and_equal_for_identical_features(
    spark, ordinary
):
    schema = (
        "customer_id string, fraud_signal_count int, risk_tier string, "
        + ", ".join(f"{name} double" for name in FRAUD_NORMS)
    )
    inliers = [(f"c{n}", 0, "NORMAL", *[n % 2 / 100] * 9) for n in range(ordinary)]
    df = create_literal_df(spark, schema, [*inliers, ("odd", 7, "HIGH", *[1.0] * 9)])
    rows = sorted(anomalies.score_anomalies(df).collect())
    assert rows == sorted(anomalies.score_anomalies(df.repartition(5)).collect())
    assert len({row.anomaly_score for row in rows}) <= 3
    assert (rows[-1].customer_id, rows[-1].anomaly_rank) == ("odd", 1)


def test_isolation_trees_sample_independently_from_all_rows(spark):
    df = spark.range(0, 30_000, 1, 5).selectExpr("id", "id / 30000 AS x")
    forest = isolation.fit_forest(df, "id", ["x"], trees=40, rows_per_tree=2)
    assert forest.path.shape == (40, 2)
    thresholds = forest.cut[:, 1]
    assert (
        len(set(thresholds)) == 40
        and thresholds.min() < 0.25
        and thresholds.max() > 0.75
    )


def test_recommendations_match_brute_force_top_k(spark):
    rng = Random(4)
    subcategories = {f"p{n:02}": rng.choice(["a", "b", "c", None]) for n in range(30)}
    purchases = {
        f"c{n}": set(rng.sample(sorted(subcategories), n % 7)) for n in range(25)
    }
    purchases["nearly all"] = set(sorted(subcategories)[2:])
    views = {
        user: set(rng.sample(sorted(subcategories), 3)) | {"unlisted"}
        for user in purchases
    }

    def make_interactions_df(products_by_user):
        rows = [
            (user, product)
            for user, products in products_by_user.items()
            for product in products
        ]
        return create_literal_df(spark, "customer_id string, product_id string", rows)

    catalog_df = create_literal_df(
        spark,
        "product_id string, subcategory string, category string",
        [
            (product, subcategory, None)
            for product, subcategory in subcategories.items()
        ],
    )
    actual = defaultdict(list)
    result_df = recommendations.recommend(
        make_interactions_df(purchases), make_interactions_df(views), catalog_df, 4
    )
    for row in sorted(result_df.collect()):
        assert row.product_id not in purchases[row.customer_id]
        actual[row.customer_id].append(row.score)

    interactions = {
        user: (purchases[user] | views[user]) - {"unlisted"} for user in purchases
    }
    popularity = Counter(
        [
            *subcategories,
            *(product for products in interactions.values() for product in products),
        ]
    )

    def expected_score(user, product):
        subcategory_products = {
            other
            for other in subcategories
            if subcategories[other] == subcategories[product]
        }
        subcategory_total = sum(popularity[other] for other in subcategory_products)
        affinity = (
            len(interactions[user] & subcategory_products)
            + 4 * subcategory_total / popularity.total()
        ) / (len(interactions[user]) + 4)
        return affinity * popularity[product] / subcategory_total

    assert set(actual) == {user for user, products in purchases.items() if products}
    for user, scores in actual.items():
        expected = sorted(
            expected_score(user, product)
            for product in subcategories.keys() - purchases[user]
        )
        assert scores == pytest.approx(expected[::-1][:4])


def test_churn_forecast_meets_auc_threshold_in_90_day_backtest(spark, large_shop):
    forecast = churn.churn_forecast(spark, large_shop, as_of=ago(days=90)).toPandas()
    labels = dict(
        churn.churn_model(spark, large_shop).select("customer_id", "churned").collect()
    )
    assert sorted(forecast.customer_id) == sorted(labels)
    churned = forecast.customer_id.map(labels).to_numpy()
    probabilities = forecast.churn_probability.to_numpy()
    assert area_under_curve(probabilities[churned], probabilities[~churned]) >= 0.75


def test_churn_features_do_not_leak_data_at_or_after_cutoff(spark, shop):
    cutoff = ago(days=90)

    def build_example():
        return (
            churn.build_churn_examples(Models(spark, data_dir), cutoff, NOW)
            .first()
            .asDict()
        )

    data_dir = shop(
        customers=[customer("a")],
        orders=[make_order("o1", "a", order_date=ago(days=99))],
    )
    before = build_example()
    shop(
        orders=[make_order("o2", "a", order_date=cutoff)],
        transactions=[make_payment("t1", "a", cutoff, payment_status="failed")],
        clickstream=[make_event("e1", "a", cutoff, event_type="add_to_cart")],
    )
    assert before["churned"]
    assert build_example() == {**before, "churned": False}


def test_churn_model_handles_single_class_labels(spark, shop):
    data_dir = shop(
        customers=[customer("b")],
        orders=[make_order("o1", "b", order_date=ago(days=99))],
    )
    (row,) = churn.churn_model(spark, data_dir).collect()
    assert (row.split, row.churned, row.churn_probability) == ("train", True, 2 / 3)
    assert churn.churn_forecast(spark, data_dir).collect() == [("b", NOW.date(), 2 / 3)]


@pytest.mark.parametrize("job", [churn.churn_model, churn.churn_forecast])
def test_churn_probabilities_are_valid_on_edge_case_data(spark, awkward_shop, job):
    rows = job(spark, awkward_shop).collect()
    assert len({row.customer_id for row in rows}) == len(rows) > 0
    assert all(0 <= row.churn_probability <= 1 for row in rows)
