"""Test table scan counts for builds and releases. All test data is synthetic."""

import uuid
from collections import Counter

import pytest

from patronlens.clock import month_start
from patronlens.models.catalog import Models, share_staging
from patronlens.models.staging import (
    filter_loaded_as_of,
    stage,
    stage_in_place,
    filter_to_run,
)
from patronlens.operators import repeats
from patronlens.plans.publishing import get_model_table
from patronlens.plans.releasing import publish_to_environment
from patronlens.quality.checks import Check, run_checks
from patronlens.quality.suites import SOURCE_TABLES, get_declared_checks
from patronlens.sources.feeds import FEEDS
from patronlens.sources.folders import materialize
from patronlens.sources.readers import read_raw
from patronlens.sources.store import PRODUCTION, Store
from tests.shops import NOW, make_order

JUNE = month_start(NOW, 1)


@pytest.fixture
def stagings(monkeypatch):
    """Count calls to Models.raw for each feed."""
    counts, original_raw = Counter(), Models.raw

    def spy_raw(models, feed):
        counts[feed.name] += 1
        return original_raw(models, feed)

    monkeypatch.setattr(Models, "raw", spy_raw)
    return counts


@pytest.fixture
def rows_read(spark):
    """Provide a function that runs an action and returns its input record count."""
    sc = spark.sparkContext

    def measure(action):
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "counting rows")
        try:
            action()
        finally:
            sc._jsc.clearJobGroup()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        # In a long session, skipped stages are quickly evicted from the status store.
        retained_ids = filter(tracker.getStageInfo, stage_ids)
        return sum(
            status_store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in retained_ids
        )

    return measure


def assert_same_rows(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    for row, expected_row in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert list(row) == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_shared_staging_matches_per_run_staging(spark, awkward_shop, feed):
    raw_df = read_raw(spark, awkward_shop, feed)
    run_times = [NOW, month_start(NOW, 4), JUNE, JUNE]
    staged_df = materialize(stage_in_place(raw_df, feed, feed.fields, run_times))
    for run_time in set(run_times):
        assert_same_rows(
            filter_to_run(staged_df, run_time),
            stage(filter_loaded_as_of(raw_df, run_time), feed, feed.fields),
        )


@pytest.mark.parametrize("tables", ["awkward_shop", "empty_shop"])
def test_prod_and_dev_profiles_share_staging(
    spark, request, store_dir, stagings, tables
):
    data_dir = request.getfixturevalue(tables)
    publish_to_environment(spark, data_dir, store_dir)
    profile_only_feeds = ("order_items", "transactions", "clickstream", "campaigns")
    assert {stagings[feed] for feed in profile_only_feeds} == {1}
    for environment, run_time in ((PRODUCTION, JUNE), ("DEV", NOW)):
        published_df = get_model_table(
            Store(spark, store_dir), "fct_customer_value", environment
        ).read()
        assert_same_rows(
            published_df,
            Models(spark, data_dir, run_time, replay=True)["fct_customer_value"],
        )


def test_share_staging_requires_replays_of_same_input_dir(
    spark, awkward_shop, empty_shop
):
    replay_models = Models(spark, awkward_shop, JUNE, replay=True)
    for incompatible_models in (
        Models(spark, awkward_shop),
        Models(spark, empty_shop, replay=True),
    ):
        with pytest.raises(ValueError, match="same input folder"):
            share_staging([replay_models, incompatible_models])


def test_checks_scan_stored_table_twice(spark, shop, rows_read):
    orders = [make_order(f"o{i // 2}", "a") for i in range(1000)]
    models = Models(spark, shop(orders=orders))
    report_df = run_checks(
        get_declared_checks(["raw_orders"]), models.__getitem__, stored=True
    )
    assert rows_read(report_df.collect) // len(orders) == 2


@pytest.mark.parametrize("fingerprint_bits", [40, 9])
@pytest.mark.parametrize("tables", ["awkward_shop", "empty_shop"])
def test_stored_checks_match_default_checks_despite_hash_collisions(
    spark, request, monkeypatch, tables, fingerprint_bits
):
    monkeypatch.setattr(repeats, "_FINGERPRINT_BITS", fingerprint_bits)
    get_relation = Models(spark, request.getfixturevalue(tables)).__getitem__
    checks = [
        *get_declared_checks(SOURCE_TABLES),
        Check("raw_orders", "customer_id", "relationships", parent="raw_customers"),
        Check("raw_order_items", "order_id", "relationships", parent="raw_orders"),
        Check("raw_order_items", "quantity", "in_range"),
    ]
    assert_same_rows(
        run_checks(checks, get_relation, stored=True), run_checks(checks, get_relation)
    )
