"""Check physical plans for scalability issues that results on small inputs would not reveal."""

import re
from collections import Counter

import pytest

from patronlens.cli import JOBS
from patronlens.ml.anomalies import score_anomalies
from patronlens.ml.recommendations import recommend
from patronlens.models import catalog
from patronlens.models.features import FRAUD_NORMS
from patronlens.operators.frames import project
from patronlens.sources.store import ExportTable
from tests.shops import ago, customer, make_payment


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def executed_plan(spark, configure, sample_shop):
    """Return a function that gets a job's final plan, with auto-broadcast off to mimic large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    return lambda name: get_final_plan(JOBS[name](spark, sample_shop))


@pytest.fixture
def tiny_partitions(configure):
    """Lower the partition size thresholds so a few thousand rows with one key count as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.mark.parametrize(
    "name",
    ["fct_customer_value", "value_score_trend"],
)
def test_plan_scans_each_feed_once_without_single_partition_or_broadcast(
    executed_plan, name
):
    plan = executed_plan(name)
    scan_counts = Counter(re.findall(r"FileScan .*?/(raw_\w+)\.parquet", plan))
    assert set(scan_counts.values()) == {1}
    assert not re.search("SinglePartition|Broadcast|Cartesian|EvalPython", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(executed_plan):
    map_side_plan = executed_plan("stg_events").split("Exchange")[1]
    assert "partial_max" in map_side_plan


def test_profile_deduplicates_each_feed_once(executed_plan, monkeypatch):
    def spy_materialize(df):
        materialized_feeds.extend(re.findall(r"raw_\w+", " ".join(df.inputFiles())))
        return original_materialize(df)

    materialized_feeds = []
    original_materialize = catalog.materialize
    monkeypatch.setattr(catalog, "materialize", spy_materialize)
    plan = executed_plan("fct_customer_value")
    assert len(materialized_feeds) == len(set(materialized_feeds)) == 5
    assert re.findall(r"FileScan .*?/(raw_\w+)\.parquet", plan) == ["raw_customers"]


def test_tied_anomaly_scores_use_skew_join(spark, tiny_partitions):
    features_df = project(
        spark.range(0, 20_000, 1, 4),
        customer_id="md5(string(id))",
        fraud_signal_count="0",
        risk_tier="'NORMAL'",
        **dict.fromkeys(FRAUD_NORMS, "IF(id < 50, id / 50, 0)"),
    )
    assert "Join(skew=true)" in get_final_plan(score_anomalies(features_df, trees=5))


def test_bestseller_recommendations_use_skew_join(spark, tiny_partitions):
    purchases_df = project(
        spark.range(0, 20_000, 1, 4), customer_id="md5(string(id))", product_id="'0'"
    )
    products_df = project(
        spark.range(9), product_id="string(id)", category="'c'", subcategory="'s'"
    )
    plan = get_final_plan(recommend(purchases_df, purchases_df, products_df, 1))
    assert re.search(r"Join\(skew=true\) \[shelf#\d+, place", plan)


def test_rows_replicated_per_run_are_not_broadcast(spark, shop, monkeypatch):
    monkeypatch.setattr(
        ExportTable, "replace_days", lambda export, alerts_df, days: alerts_df
    )
    chargeback = make_payment(
        "t1", "a", ago(days=1), payment_status="chargeback", device_id="d"
    )
    data_dir = shop(customers=[customer("a")], transactions=[chargeback])
    alerts_df = JOBS["risk_escalation_alerts"](spark, data_dir)
    assert "Broadcast" not in get_final_plan(alerts_df)
    assert [alert.customer_id for alert in alerts_df.collect()] == ["a"]
