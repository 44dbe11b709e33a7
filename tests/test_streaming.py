"""Streaming tables must converge regardless of input batching, ordering and interruptions."""

import re
from pathlib import Path
from random import Random

import pytest

from patronlens.operators.frames import create_literal_df
from patronlens.sources.feeds import TRANSACTIONS
from patronlens.sources.readers import read_raw
from patronlens.sources.store import Store, Table
from patronlens.streaming import browsing, ingest, jobs, payments, tables
from tests.shops import NOW, ago, delivered, make_event, make_payment

# Synthetic payment record.
PAYMENT_FILE = "header\nT1,,A,2025-07-01 05:00:00,12.50,usd,,001234,failed,,,,,,,,false"

STREAMING_TABLES = {
    "stream_landing_ingest": ingest.PaymentFileLoads,
    "stream_transactions_upsert": ingest.CurrentPayments,
    "stream_hourly_payment_health": payments.HourlyPaymentHealth,
    "stream_rapid_repeat_alerts": payments.RapidRepeatAlerts,
    "stream_shared_device_alerts": payments.SharedDeviceAlerts,
    "stream_order_payment_match": payments.OrderPaymentMatches,
    "stream_abandoned_carts": browsing.AbandonedCarts,
    "stream_visits_by_inactivity": browsing.Visits,
    "stream_offer_decisions": browsing.OfferDecisions,
}


def test_late_and_corrected_payments_update_alerts_across_midnight(
    spark, shop, store_dir
):
    def run_alert_stream(*rows):
        alerts_df = jobs.stream_rapid_repeat_alerts(
            spark, shop(transactions=list(rows)), store_dir
        )
        return dict(
            alerts_df.select("transaction_id", "previous_transaction_id").collect()
        )

    def midnight_plus(seconds):
        return ago(hours=6, seconds=-seconds)

    assert (
        run_alert_stream(
            make_payment("t1", "a", midnight_plus(-50)),
            make_payment("t3", "a", midnight_plus(20)),
        )
        == {}
    )
    assert run_alert_stream(make_payment("t2", "a", midnight_plus(-10))) == {
        "t2": "t1",
        "t3": "t2",
    }
    assert (
        run_alert_stream(make_payment("t2", "b", ago(days=90), _loaded_at=None)) == {}
    )


def test_late_event_merges_two_visits(spark, shop, store_dir):
    def run_visit_stream(*rows):
        visits_df = jobs.stream_visits_by_inactivity(
            spark, shop(clickstream=list(rows)), store_dir
        )
        return sorted(visits_df.select("visit_start", "visit_end", "events").collect())

    start_time = ago(minutes=390)
    end_time = ago(minutes=330)
    assert run_visit_stream(
        make_event("e1", "a", start_time), make_event("e1", "a", end_time)
    ) == [
        (start_time, start_time, 1),
        (end_time, end_time, 1),
    ]
    assert run_visit_stream(make_event("e2", "a", ago(minutes=360))) == [
        (start_time, end_time, 2)
    ]


def test_offer_is_decided_once_for_earliest_event_version(spark, shop, store_dir):
    def run_offer_stream(*rows):
        cart_events = [{**row, "event_type": "add_to_cart"} for row in rows]
        decisions_df = jobs.stream_offer_decisions(
            spark, shop(clickstream=cart_events), store_dir
        )
        return sorted(decisions_df.collect())

    schema = (
        "customer_id string, recommended_offer_type string, recommended_channel string"
    )
    offers = browsing.OfferDecisions(spark, shop(), store_dir).offers
    offers.replace(create_literal_df(spark, schema, [("a", "winback_offer", "sms")]))
    run_offer_stream(
        make_event("e1", "a", NOW),
        make_event("e2", "b", ago(days=1)),
        make_event("e3", "", NOW),
    )
    offers.replace(create_literal_df(spark, schema, [("a", "loyalty_reward", "push")]))
    assert run_offer_stream(
        make_event("E1", "A", ago(days=2)), make_event("e2", "b", NOW)
    ) == [
        ("e1", "a", ago(days=2), True, "winback_offer", "sms"),
        ("e2", "b", ago(days=1), False, "new_arrival", "email"),
    ]


def test_ingested_files_feed_downstream_job(spark, shop, store_dir):
    data_dir = shop(files=[delivered("transactions/1", PAYMENT_FILE)])
    for _ in range(2):
        jobs.stream_landing_ingest(spark, data_dir, store_dir)
    assert read_raw(spark, store_dir, TRANSACTIONS).select("card_bin").collect() == [
        ("001234",)
    ]
    current_df = jobs.stream_transactions_upsert(spark, store_dir, store_dir)
    assert current_df.select("transaction_id", "is_failed").collect() == [("t1", True)]


def test_stream_ignores_incomplete_writes(spark, shop, store_dir):
    def interrupt_write(written_df):
        # Simulate a truncated Parquet file left by a killed job.
        Path(written_df.inputFiles()[0].removeprefix("file://")).write_bytes(b"PAR1")
        raise InterruptedError

    raw_df = read_raw(
        spark, shop(transactions=[make_payment("t1", "a", NOW)]), TRANSACTIONS
    )
    table = Store(spark, store_dir).table(TRANSACTIONS.table)
    table.append(raw_df)
    with pytest.raises(InterruptedError):
        table.replace(raw_df, approve=interrupt_write)
    assert jobs.stream_transactions_upsert(spark, store_dir, store_dir).count() == 1


def test_stream_uses_rocksdb_state_store_when_provider_is_unset(spark, shop, store_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    query = ingest.CurrentPayments(session, shop(), store_dir).start()
    query.awaitTermination()
    assert "rocksdb" in str(query.lastProgress)
