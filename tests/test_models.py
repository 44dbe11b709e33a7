"""Test model semantics against hand-calculated results."""

from decimal import Decimal

import pytest

from patronlens.models import jobs
from patronlens.models.catalog import Models, read_staged
from patronlens.sources.feeds import CLICKSTREAM, CUSTOMERS
from tests.shops import (
    NOW,
    ago,
    customer,
    make_event,
    make_order_item,
    make_order,
    make_payment,
)


def collect_by_customer(df):
    return {row.customer_id: row for row in df.collect()}


def test_staging_deduplication_precedence(spark, shop):
    data_dir = shop(
        customers=[
            customer("later", loyalty_tier="silver"),
            customer(" LATER ", loyalty_tier=" Gold", _loaded_at=NOW),
            customer("untimed", loyalty_tier="bronze", _loaded_at=None),
            customer("untimed", loyalty_tier="gold", _loaded_at=NOW),
            customer("tied", first_name="B", loyalty_tier="bronze"),
            customer("tied", first_name="A", loyalty_tier="silver"),
            customer("tied", first_name=None, loyalty_tier="silver"),
            customer("hidden"),
            customer("hidden", email=None, _loaded_at=NOW),
            customer(None),
        ]
    )
    staged_df = read_staged(spark, data_dir, CUSTOMERS, "loyalty_tier")
    assert dict(staged_df.collect()) == {
        "later": "gold",
        "untimed": "bronze",
        "tied": "bronze",
    }


def test_order_features_at_line_item_grain_and_order_grain(spark, shop):
    data_dir = shop(
        orders=[
            make_order("o1", "a", 110, discount_amount=Decimal(10), channel="web"),
            make_order("o2", "a", 20, channel="in_store"),
            make_order("o3", "a", 30, channel="in_store"),
            make_order("o4", "a", 999, order_status="returned"),
        ],
        order_items=[
            make_order_item("o1", "p1"),
            make_order_item("o1", "p2"),
            make_order_item("o1", "p3"),
            make_order_item("o2", "p1"),
        ],
    )
    columns = "total_orders total_revenue discount_ratio return_rate preferred_channel".split()
    per_line = jobs.customer_order_features(spark, data_dir).select(*columns).first()
    per_order = (
        jobs.customer_order_features_per_order(spark, data_dir).select(*columns).first()
    )
    assert per_line == (3, 350, 3 / 5, 0, "web")
    assert per_order == (3, 150, 1 / 3, 1 / 4, "in_store")


def test_fraud_flag_thresholds_are_exclusive(spark, shop):
    def make_burst(customer_id, gaps, days_ago):
        timestamps = [
            ago(days=days_ago, seconds=-sum(gaps[:n])) for n in range(len(gaps) + 1)
        ]
        return [
            make_payment(
                f"{customer_id}{n}",
                customer_id,
                ts,
                card_bin=f"00{n}",
                geo_country=f"x{max(n, 1)}",
            )
            for n, ts in enumerate(timestamps)
        ]

    out_of_window = make_payment("early", "edge", ago(days=30, seconds=1))
    payments = [
        *make_burst("at", [0, 59], 1),
        *make_burst("over", [0, 59, 59], 1),
        *make_burst("edge", [60], 30),
    ]
    signals = collect_by_customer(
        jobs.customer_fraud_signals(
            spark, shop(transactions=[*payments, out_of_window])
        )
    )
    assert (signals["at"].fraud_signal_count, signals["at"].risk_tier) == (0, "NORMAL")
    assert (signals["over"].fraud_signal_count, signals["over"].risk_tier) == (
        3,
        "MEDIUM",
    )
    assert signals["edge"].rapid_repeat_txn_count == 0


def test_scores_for_idle_and_ideal_customers(spark, shop):
    message = {"customer_id": "ideal", "sent_at": NOW, "clicked_at": NOW}
    view = {"event_type": "product_view", "category": "home"}
    data_dir = shop(
        customers=[customer("idle"), customer("ideal")],
        orders=[make_order(f"o{n}", "ideal", 600) for n in range(10)],
        order_items=[
            make_order_item("o0", "p1", category="home", line_total=Decimal(600))
        ],
        clickstream=[
            make_event(f"e{n}", "ideal", NOW, session_id=f"s{n}", **view)
            for n in range(25)
        ],
        campaigns=[{"campaign_response_id": f"m{n}", **message} for n in range(4)],
    )
    profile_df = jobs.fct_customer_value(spark, data_dir)
    assert len(profile_df.columns) == 96
    rows = collect_by_customer(profile_df)
    score_columns = (
        "customer_value_score",
        "churn_risk_score",
        "personalization_score",
    )
    assert [rows["idle"][name] for name in score_columns] == [0, 50, 0]
    assert [rows["ideal"][name] for name in score_columns] == [100, 0, 100]
    assert (rows["idle"].recency_days, rows["idle"].risk_tier) == (999, "NORMAL")
    assert rows["ideal"].top_category_1_score == pytest.approx(0.7 + 0.3 * 25 / 50)
    assert str(rows["ideal"].category_entropy) == "0.0"


def test_models_can_be_queried_in_sql(spark, shop):
    Models(spark, shop(orders=[make_order("o1", "a", 70)])).register_views("fct_orders")
    assert spark.sql("SELECT sum(net_revenue) FROM fct_orders").collect() == [(70,)]


def test_staging_prunes_columns_after_last_requested_column(spark, empty_shop, capsys):
    read_staged(spark, empty_shop, CLICKSTREAM, "event_type").explain("formatted")
    plan = capsys.readouterr().out
    assert "event_type" in plan
    assert "page_url" not in plan


def test_profile_reads_only_feeds_needed_for_requested_columns(spark, empty_shop):
    class SpyModels(Models):
        def raw(self, feed):
            tables_read.append(feed.table)
            return super().raw(feed)

    tables_read = []
    SpyModels(spark, empty_shop).profile(["customer_id", "risk_tier"])
    assert tables_read == ["raw_customers", "raw_transactions"]
