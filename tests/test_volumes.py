"""Test shuffle and write volumes for builds. All test events are synthetic."""

import uuid
from pathlib import Path

import pytest

from patronlens.models import catalog, sessions
from patronlens.models.catalog import WIDE_PROFILE, Models
from patronlens.models.staging import stage, stage_in_place
from patronlens.operators import repeats
from patronlens.operators.frames import project
from patronlens.plans.publishing import get_model_table
from patronlens.quality.checks import Check, run_checks
from patronlens.quality.jobs import dq_duplicate_keys
from patronlens.quality.suites import AGGREGATE_TABLES
from patronlens.session import with_settings
from patronlens.sources.feeds import CLICKSTREAM, FEEDS
from patronlens.sources.readers import read_raw
from patronlens.sources.store import Store
from tests.shops import ago, customer, make_event

NUM_EVENTS = 20_000


def make_deterministic_id(seed):
    return uuid.uuid5(uuid.NAMESPACE_OID, str(seed)).hex


@pytest.fixture
def busy_shop(shop):
    """Create events spanning three months, with poorly compressible text and one duplicate."""
    events = [
        make_event(
            make_deterministic_id(n),
            "a",
            ago(days=n % 60),
            page_url=make_deterministic_id(-n),
        )
        for n in range(NUM_EVENTS)
    ]
    return shop(customers=[customer("a")], clickstream=[*events, events[0]])


@pytest.fixture
def shuffled_bytes(spark):
    """Provide a function that runs an action and returns its shuffle write size in bytes."""
    scala_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        scala_sc.listenerBus().waitUntilEmpty()
        return scala_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(action):
        bytes_before = get_total_shuffle_bytes()
        action()
        return get_total_shuffle_bytes() - bytes_before

    return measure


def test_single_version_records_are_not_shuffled(spark, busy_shop, shuffled_bytes):
    assert (
        0
        < shuffled_bytes(Models(spark, busy_shop)["stg_events"].collect)
        < 16 * NUM_EVENTS
    )


@pytest.mark.parametrize("fingerprint_bits", [40, 9])
def test_stage_in_place_matches_stage_despite_hash_collisions(
    spark, awkward_shop, monkeypatch, fingerprint_bits
):
    monkeypatch.setattr(repeats, "_FINGERPRINT_BITS", fingerprint_bits)
    for feed in FEEDS:
        raw_df = read_raw(spark, awkward_shop, feed)
        expected = sorted(stage(raw_df, feed, feed.fields).collect())
        assert sorted(stage_in_place(raw_df, feed, feed.fields).collect()) == expected


def test_browsing_preferences_shuffles_one_row_per_session(spark, shuffled_bytes):
    events_df = project(
        spark.range(0, NUM_EVENTS, 1, 2),
        customer_id="'a'",
        session_id="md5(string(id div 4))",
        event_timestamp="TIMESTAMP_NTZ '2025-06-01 00:00:00'",
        device_type="IF(id % 4 = 0, 'desktop', 'mobile')",
        category="element_at(array('home', 'beauty', NULL, 'sports'), int(id % 4) + 1)",
    )
    preferences_df = sessions.browsing_preferences(events_df)
    assert 0 < shuffled_bytes(preferences_df.collect) < 25 * NUM_EVENTS
    assert preferences_df.collect() == [("a", "mobile", "beauty")]


@pytest.mark.parametrize("model", ["stg_events", "fct_orders"])
def test_month_partitioned_models_are_written_without_shuffle(
    spark, busy_shop, store_dir, shuffled_bytes, model
):
    table = get_model_table(Store(spark, store_dir), model)
    events_df = read_raw(spark, busy_shop, CLICKSTREAM)
    df = events_df.withColumnRenamed("event_timestamp", table.time_column)
    assert shuffled_bytes(lambda: table.replace(df)) == 0
    partition_dirs = sorted(path.split("/")[-2] for path in table.read().inputFiles())
    assert partition_dirs == ["part=202505", "part=202506", "part=202507"]
    assert table.read().count() == NUM_EVENTS + 1


def test_with_settings_does_not_modify_original_session(spark, configure):
    inherited_key = "spark.sql.shuffle.partitions"
    overridden_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({inherited_key: "3"})
    with with_settings(spark.range(4), {overridden_key: "5"}) as df:
        assert [
            df.sparkSession.conf.get(key) for key in (inherited_key, overridden_key)
        ] == ["3", "5"]
        assert spark.conf.get(overridden_key) == "0"
        assert df.count() == 4
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'rows_*'").collect()


def test_profile_reuses_materialized_aggregates(spark, awkward_shop, monkeypatch):
    def spy_raw(feed):
        feeds_read.append(feed.name)
        return read_raw(spark, awkward_shop, feed)

    previous_models = Models(spark, awkward_shop)
    models = Models(spark, awkward_shop)
    feeds_read = []
    previous_models.compute_once(*AGGREGATE_TABLES)
    models.stored.update(previous_models.stored)
    monkeypatch.setattr(models, "raw", spy_raw)
    profile_df = models[WIDE_PROFILE]
    expected_df = Models(spark, awkward_shop)[WIDE_PROFILE]
    assert sorted(feeds_read) == ["campaigns", "customers"]
    assert profile_df.dtypes == expected_df.dtypes
    for row, expected_row in zip(
        sorted(profile_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert list(row) == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        ]


def test_profile_does_not_materialize_event_ids_or_anonymous_events(
    spark, shop, monkeypatch
):
    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_materialize = catalog.materialize
    monkeypatch.setattr(catalog, "materialize", spy_materialize)
    events = [
        make_event("e1", "a", ago(days=3)),
        make_event("e2", "a", ago(days=3), session_id="s2", _loaded_at=ago(days=2)),
        make_event("e2", None, ago(days=3), session_id="s2", _loaded_at=ago(days=1)),
    ]
    models = Models(spark, shop(customers=[customer("a")], clickstream=events))
    assert models.profile(["total_sessions"]).collect() == [(1,)]
    (events_df,) = materialized_dfs
    assert events_df.count() == 1 and "event_id" not in events_df.columns


def test_duplicate_report_does_not_shuffle_payloads_of_unique_keys(
    spark, configure, busy_shop, shuffled_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = dq_duplicate_keys(spark, busy_shop)
    assert 0 < shuffled_bytes(report_df.collect) < 16 * NUM_EVENTS
    assert [row[:5] for row in report_df.collect()] == [
        ("raw_clickstream", make_deterministic_id(0), 2, 1, 1)
    ]


def test_unique_values_in_stored_table_are_not_shuffled(
    spark, busy_shop, shuffled_bytes
):
    events_df = read_raw(spark, busy_shop, CLICKSTREAM)
    checks = [Check("events", column, "unique") for column in ("event_id", "referrer")]
    report_df = run_checks(checks, lambda _: events_df, stored=True)
    assert 0 < shuffled_bytes(report_df.collect) < 16 * NUM_EVENTS
    failures = {row.column_name: row.failures for row in report_df.collect()}
    assert failures == {"event_id": 1, "referrer": 0}


def test_materialized_models_store_hex_strings_compactly(spark, busy_shop):
    models = Models(spark, busy_shop)
    models.compute_once("stg_events")
    files = [
        Path(path.removeprefix("file:")) for path in models["stg_events"].inputFiles()
    ]
    assert sum(file.stat().st_size for file in files) < 48 * NUM_EVENTS
