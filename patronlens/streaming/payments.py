"""Streaming tables for payment monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlens.functions.dates import (
    MICROS_PER_HOUR,
    boundaries_between,
    epoch_day,
    epoch_micros,
    epoch_second,
    truncate_to_hour,
    truncate_to_day,
)
from patronlens.functions.expressions import all_not_null
from patronlens.models.payments import FRAUD_FLAGS, RAPID_REPEAT_SECONDS
from patronlens.models.rules import has_status
from patronlens.models.staging import (
    cleaning_exprs,
    extract_versions,
    select_latest_versions,
)
from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.operators.running import (
    RunningAggregate,
    as_of_join,
    compute_distinct_count_deltas,
)
from patronlens.sources.feeds import ORDERS, TRANSACTIONS
from patronlens.streaming.base import LiveTable

_CUSTOMER_TIME_COLUMNS = ("customer_id", "transaction_date")


class HourlyPaymentHealth(LiveTable):
    """Distinct counts of payments, failures and chargebacks per hour and country.

    Deduplication state is distributed by payment ID, so even the busiest hour needs only three
    counters of aggregation state.
    """

    name = "hourly_payment_health"
    keys = ("hour_start", "geo_country")

    # Minimum number of payments required to raise an alert.
    _LEAST_PAYMENTS = 10

    def changes(self) -> DataFrame:
        payments_df = self.clean_stream(
            TRANSACTIONS, *_CUSTOMER_TIME_COLUMNS, "payment_status", "geo_country"
        )
        failure_status_expr = (
            "IF(payment_status IN ('failed', 'chargeback'), payment_status, NULL)"
        )
        outcomes_df = project(
            payments_df.filter(all_not_null(_CUSTOMER_TIME_COLUMNS)),
            "transaction_id",
            "geo_country",
            hour_start=truncate_to_hour("transaction_date"),
            outcome=f"explode(array('attempt', {failure_status_expr}))",
        )
        counts_df = aggregate_by(
            outcomes_df.filter("outcome IS NOT NULL").dropDuplicates(),
            ["hour_start", "geo_country"],
            transactions="count_if(outcome = 'attempt')",
            failed="count_if(outcome = 'failed')",
            chargebacks="count_if(outcome = 'chargeback')",
        )
        exceeds_threshold = FRAUD_FLAGS["high_failure_rate_flag"].exceeded(
            "failed / transactions"
        )
        return derive(
            counts_df,
            failure_rate="failed / transactions",
            alert=f"transactions >= {self._LEAST_PAYMENTS} AND {exceeds_threshold}",
        )


class RapidRepeatAlerts(LiveTable):
    """Payments made within a minute of the same customer's previous payment.

    An update can change a payment's timestamp or customer, affecting alerts for both the old and
    new values. Streaming state holds each payment's latest version and every transaction day it
    has had, and that version is written to the history under each of those days. A day's history is
    therefore enough to determine its current payments, and a micro-batch reads only nearby days.
    """

    name = "rapid_repeat_alerts"
    keys = ("transaction_id", "period")

    def changes(self) -> DataFrame:
        payments_df = aggregate_by(
            extract_versions(
                self.raw_stream(TRANSACTIONS), TRANSACTIONS, _CUSTOMER_TIME_COLUMNS
            ),
            ["record_id"],
            version="max(version)",
            days=f"collect_set({epoch_day('version.transaction_date')})",
        )
        customer_expr = cleaning_exprs(TRANSACTIONS, _CUSTOMER_TIME_COLUMNS)[
            "customer_id"
        ]
        return derive(
            payments_df, customer_id=customer_expr, period="explode(days)"
        ).drop("days")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.record(batch_df, batch_id)
        affected_df = history.near(history.everything, history.new, "record_id")
        adjacent_df = history.near(
            history.everything, affected_df, "customer_id", before=1, after=1
        )
        versions_df = history.near(
            history.everything, adjacent_df, "record_id", before=1, after=1
        )
        payments_df = project(
            select_latest_versions(versions_df),
            **cleaning_exprs(TRANSACTIONS, _CUSTOMER_TIME_COLUMNS),
        )
        gaps_df = derive(
            _with_rapid_gaps(payments_df.filter(all_not_null(_CUSTOMER_TIME_COLUMNS))),
            period=epoch_day("transaction_date"),
        )
        recomputed_df = history.near(gaps_df, affected_df, "customer_id", after=1)
        changes_df = recomputed_df.filter("gap_seconds IS NOT NULL")

        if not history.all_new and (days := history.periods(after=1)):
            evaluated_df = union_all(
                [recomputed_df, project(history.new, transaction_id="record_id")]
            )
            predicate = f"period IN ({', '.join(map(str, days))})"
            existing_df = self.rows.matching(evaluated_df, "transaction_id", predicate)
            changes_df = changes_df.join(
                existing_df.select(*self.keys), list(self.keys), "full"
            )
        self.rows.upsert(
            changes_df.select(gaps_df.columns), deleted="gap_seconds IS NULL"
        )

    def read(self) -> DataFrame:
        return self.rows.read().drop("period")


def _with_rapid_gaps(payments_df: DataFrame) -> DataFrame:
    """Add each dated payment's predecessor and time gap. The gap is null except for rapid repeats.

    Payments are sorted within slots as wide as the repeat threshold, which avoids sorting a
    customer's full history. Each slot's last payment is copied into the next slot so that ``lag``
    works across slot boundaries.
    """
    slotted_df = project(
        payments_df,
        "customer_id",
        slot=f"floor({epoch_second('transaction_date')} / {RAPID_REPEAT_SECONDS})",
        payment="struct(transaction_date, transaction_id)",
        own="true",
    )
    last_in_slot_df = aggregate_by(
        slotted_df, ["customer_id", "slot"], payment="max(payment)"
    )
    carryover_df = project(
        last_in_slot_df, "customer_id", "payment", slot="slot + 1", own="false"
    )
    lagged_df = derive(
        union_all([slotted_df, carryover_df]),
        previous="lag(payment) OVER (PARTITION BY customer_id, slot ORDER BY payment)",
    )
    gap_expr = boundaries_between(
        "second", "previous.transaction_date", "payment.transaction_date"
    )
    return project(
        lagged_df.filter("own"),
        transaction_id="payment.transaction_id",
        customer_id="customer_id",
        transaction_date="payment.transaction_date",
        previous_transaction_id="previous.transaction_id",
        gap_seconds=f"IF({gap_expr} < {RAPID_REPEAT_SECONDS}, {gap_expr}, NULL)",
    )


class SharedDeviceAlerts(LiveTable):
    """Devices that exceed the distinct customer threshold in a 30-day window ending at midnight.

    A sliding window aggregation would keep each payment in the state of 30 windows. Instead, it is
    stored once, and each micro-batch recomputes only the windows for its devices near its dates.
    """

    name = "shared_device_alerts"
    keys = ("device_id", "window_end")

    _WINDOW_DAYS = 30

    def changes(self) -> DataFrame:
        required_cols = (*_CUSTOMER_TIME_COLUMNS, "device_id")
        day_expr = epoch_day("transaction_date")
        return project(
            self.clean_stream(TRANSACTIONS, *required_cols).filter(
                all_not_null(required_cols)
            ),
            "device_id",
            "customer_id",
            "transaction_id",
            day=day_expr,
            period=f"floor({day_expr} / {self._WINDOW_DAYS})",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.record(batch_df, batch_id)
        payments_df = history.near(
            history.everything, history.new, "device_id", before=1, after=1
        )
        alerts_df = derive(
            self._crowded_days(payments_df), period=f"floor(day / {self._WINDOW_DAYS})"
        )
        self.rows.upsert(
            project(
                history.near(alerts_df, history.new, "device_id", after=1),
                "device_id",
                window_end=truncate_to_day("date_from_unix_date(int(day) + 1)"),
                customers="customers",
                transactions="transactions",
            )
        )

    def _crowded_days(self, payments_df: DataFrame) -> DataFrame:
        """Return one row per device and last ``day`` of a window above the customer threshold."""
        distinct_cols = {"customers": "customer_id", "transactions": "transaction_id"}
        deltas_df = union_all(
            compute_distinct_count_deltas(
                payments_df, ["device_id"], column, "day", self._WINDOW_DAYS
            ).withColumnRenamed("change", name)
            for name, column in distinct_cols.items()
        )
        # After this aggregation a device has at most one row per day.
        daily_df = aggregate_by(
            deltas_df, ["device_id", "day"], **{n: f"sum({n})" for n in distinct_cols}
        )
        over_clause = "OVER (PARTITION BY device_id ORDER BY day)"
        running_counts_df = project(
            daily_df,
            "device_id",
            since="day",
            until=f"lead(day) {over_clause}",
            **{name: f"sum({name}) {over_clause}" for name in distinct_cols},
        )
        flagged_df = running_counts_df.filter(
            FRAUD_FLAGS["high_risk_device_flag"].exceeded("customers")
        )
        return derive(flagged_df, day="explode(sequence(since, until - 1))")


class OrderPaymentMatches(LiveTable):
    """Orders matched to any authorized payments made in the following hour.

    A stream-stream outer join emits an unpaid order only once the watermark passes, and then drops
    late payments. Instead, both streams are written to one history, so either can arrive first.
    """

    name = "order_payment_matches"
    keys = ("order_id", "order_date")

    def changes(self) -> DataFrame:
        orders_df = project(
            self.clean_stream(ORDERS, "order_date"), "order_id", at="order_date"
        )
        attempts_df = self.clean_stream(
            TRANSACTIONS, "order_id", "transaction_date", "payment_status"
        )
        payments_df = project(
            attempts_df.filter(has_status("authorized")),
            "order_id",
            "transaction_id",
            at="transaction_date",
        )
        events_df = union_all([orders_df, payments_df]).filter(
            all_not_null(["order_id", "at"])
        )
        return derive(events_df, period=epoch_day("at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.record(batch_df, batch_id)
        # Negate timestamps so that the hour after an order becomes a trailing window.
        events_df = derive(history.everything, micros=f"-{epoch_micros('at')}")
        orders_df = history.near(
            events_df.filter("transaction_id IS NULL"),
            history.new,
            "order_id",
            before=1,
        )
        payments_df = history.near(
            events_df.filter("transaction_id IS NOT NULL"),
            history.new,
            "order_id",
            before=1,
            after=1,
        )
        window_micros = MICROS_PER_HOUR + 1
        change_dfs = [
            compute_distinct_count_deltas(
                payments_df, ["order_id"], "transaction_id", "micros", window_micros
            ),
            project(
                payments_df, "order_id", "micros", payment="struct(at, transaction_id)"
            ),
        ]
        matched_df = as_of_join(
            project(orders_df, "order_id", "micros", order_date="at").distinct(),
            union_all(change_dfs),
            ["order_id"],
            matches=RunningAggregate("sum", "change"),
            earliest=RunningAggregate("min", "payment"),
        )
        self.rows.upsert(
            project(
                matched_df,
                *self.keys,
                payments="coalesce(matches, 0)",
                transaction_id="IF(matches > 0, earliest.transaction_id, NULL)",
                paid_at="IF(matches > 0, earliest.at, NULL)",
            )
        )
