"""What builds and refreshes leave in the store, above all when they are repeated or stopped."""

import re
from datetime import timedelta

import pandas as pd
import pytest
from patronlens.clock import run_label
from patronlens.models import features
from patronlens.plans import publishing
from patronlens.quality.checks import DataQualityError
from patronlens.sources.store import Store, Table
from tests.comparing import assert_matches_sql
from tests.shops import NOW, customer, make_order_item, make_order, make_payment

TOMORROW = NOW + timedelta(days=1)


def make_baseline_rows():
    return {
        "customers": [customer("a", loyalty_tier="gold"), customer("b")],
        "orders": [make_order("o1", "a"), make_order("o2", "stranger", -900)],
        "order_items": [make_order_item("o1", "p1", category="home")],
        "transactions": [make_payment("t1", "a", NOW), make_payment("t2", "b", NOW)],
    }


def test_features_change_only_with_a_newer_profile_or_a_full_refresh(
    spark, shop, store_dir
):
    def publish(**options):
        stored = publishing.feat_fraud_behavior(spark, data_dir, store_dir, **options)
        return dict(stored.select("customer_id", "feature_created_at").collect())

    data_dir = shop(customers=[customer("a"), customer("b")])
    assert publish() == {"a": NOW, "b": NOW}
    shop(customers=[customer("b", email=None, _loaded_at=NOW), customer("c")])
    assert publish() == {"a": NOW, "b": NOW}
    assert publish(as_of=TOMORROW) == {"a": TOMORROW, "b": NOW, "c": TOMORROW}
    assert publish(full_refresh=True) == {"a": NOW, "c": NOW}


def test_features_out_of_range_are_not_published(spark, shop, store_dir, monkeypatch):
    monkeypatch.setattr(features, "LOYALTY_NORM", "1.5D")
    with pytest.raises(DataQualityError, match="in_range on loyalty_norm"):
        publishing.feat_customer_segmentation(
            spark, shop(**make_baseline_rows()), store_dir
        )
    assert not publishing.get_model_table(
        Store(spark, store_dir), "feat_customer_segmentation"
    ).writes()


@pytest.mark.parametrize(
    "job",
    [
        publishing.snap_customer_profile,
        publishing.feat_segmentation_refresh,
        publishing.feat_fraud_schema_sync,
    ],
)
def test_a_series_of_runs_can_be_stopped_and_repeated(
    spark, awkward_shop, store_dir, monkeypatch, job
):
    replace = Table.replace

    def stopping(table, frame, label):
        if label == run_label(NOW):
            assert not table.read().isEmpty()
            raise InterruptedError
        return replace(table, frame, label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", stopping)
        job(spark, awkward_shop, store_dir)
    job(spark, awkward_shop, store_dir)
    assert_matches_sql(job(spark, awkward_shop, store_dir), job.__name__, awkward_shop)


def test_unknown_customers_are_warned_of(spark, shop, caplog):
    publishing.fct_orders(spark, shop(**make_baseline_rows()))
    assert "fct_orders has 1 rows of unknown customers" in caplog.text
