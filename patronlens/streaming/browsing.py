"""Streaming tables built from the clickstream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from patronlens.functions.dates import epoch_day, epoch_second
from patronlens.functions.expressions import all_not_null
from patronlens.models.catalog import Models
from patronlens.models.features import DEFAULT_CHANNEL, DEFAULT_OFFER, RECOMMENDATIONS
from patronlens.models.rules import VISITOR_ID, is_event
from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.operators.joins import lookup_join
from patronlens.reports.marketing import activation_rows
from patronlens.sources.feeds import CLICKSTREAM
from patronlens.sources.store import Table
from patronlens.streaming.base import LiveTable
from patronlens.streaming.tables import BatchWithHistory, KeyedTable


class AbandonedCarts(LiveTable):
    """Signed-in sessions with a cart and no purchase. A later purchase deletes the session's row.

    Event IDs are deduplicated in a separate stateful operator. Per-session state holds only a few
    counters and the products in the cart, regardless of the number of events.
    """

    name = "abandoned_carts"
    keys = ("customer_id", "session_id")

    def changes(self) -> DataFrame:
        required_cols = (*self.keys, "event_timestamp")
        events_df = self.clean_stream(
            CLICKSTREAM, *required_cols, "event_type", "product_id"
        ).filter(all_not_null(required_cols))
        is_cart_add = is_event("add_to_cart")
        deduplicated_df = project(
            events_df,
            *self.keys,
            "event_id",
            as_cart_add=f"explode(IF({is_cart_add}, array(false, true), array(false)))",
        ).dropDuplicates()
        return aggregate_by(
            union_all([events_df, deduplicated_df]),
            self.keys,
            session_start="min(event_timestamp)",
            session_end="max(event_timestamp)",
            events="count_if(NOT as_cart_add)",
            cart_adds="count_if(as_cart_add)",
            products=f"sort_array(collect_set(IF({is_cart_add}, product_id, NULL)))",
            purchased=f"bool_or({is_event('purchase')})",
        ).filter("cart_adds > 0")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.upsert(batch_df, deleted="purchased")

    def read(self) -> DataFrame:
        return self.rows.read().drop("purchased")


class Visits(LiveTable):
    """Each visitor's events, sessionized into visits with a 30-minute inactivity timeout.

    Events in the same half-hour slot always belong to the same visit. Each micro-batch is therefore
    aggregated by slot and merged with the stored visits that overlap those days, summing the
    counts. Streaming state deduplicates event IDs within a slot. It also tracks the rare IDs that
    appear in multiple slots, so only those need rechecking when a visit is extended.
    """

    name = "visits"
    keys = ("resolved_user_id", "visit_start")

    _IDLE_SECONDS = 30 * 60
    _COUNTED = {"events": "NOT as_purchase", "purchases": "as_purchase"}

    def changes(self) -> DataFrame:
        columns = ("customer_id", "anonymous_id", "event_timestamp", "event_type")
        events_df = self.clean_stream(CLICKSTREAM, *columns)
        slotted_df = project(
            events_df.filter(f"{VISITOR_ID} != '' AND event_timestamp IS NOT NULL"),
            "event_id",
            "event_timestamp",
            resolved_user_id=VISITOR_ID,
            slot=self._slot("event_timestamp"),
            period=epoch_day("event_timestamp"),
            as_purchase=f"explode(IF({is_event('purchase')}, array(false, true), array(false)))",
        )
        timestamps_df = slotted_df.drop("event_id", "as_purchase")
        deduplicated_df = slotted_df.drop("event_timestamp").dropDuplicates()
        event_slots_df = aggregate_by(
            slotted_df,
            ["resolved_user_id", "event_id", "as_purchase"],
            slots="collect_set(slot)",
        )
        return union_all(
            [timestamps_df, deduplicated_df, event_slots_df.filter("size(slots) > 1")]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.record(batch_df, batch_id)
        label = f"batch{batch_id}"
        if self.rows.table.writes(label):
            return
        multi_slot_ids = KeyedTable(
            self.own.table("scattered_ids"),
            ["resolved_user_id", "event_id", "as_purchase", "slot"],
        )
        multi_slot_ids.upsert(
            project(history.new, *multi_slot_ids.keys[:-1], slot="explode(slots)")
        )

        intervals_df = self._pieces(history)
        count_exprs = {f"slot_{name}": f"sum(slot_{name})" for name in self._COUNTED}
        merged_df = aggregate_by(
            intervals_df,
            self.keys,
            visit_end="max(until)",
            **count_exprs,
            grew="bool_or(is_new)",
        )
        visits_df = self._with_surplus(
            merged_df.filter("grew").drop("grew"), multi_slot_ids
        )
        superseded_df = project(
            intervals_df.filter("NOT is_new AND since != visit_start"),
            "resolved_user_id",
            visit_start="since",
            visit_end="until",
        )
        changes_df = derive(
            union_all([visits_df, superseded_df]), period=epoch_day("visit_end")
        )
        self.rows.upsert(changes_df, deleted="slot_events IS NULL", label=label)

    def read(self) -> DataFrame:
        count_exprs = {
            name: f"slot_{name} - coalesce(surplus_{name}, 0)" for name in self._COUNTED
        }
        return project(self.rows.read(), *self.keys, "visit_end", **count_exprs)

    def _pieces(self, history: BatchWithHistory) -> DataFrame:
        """Return new slots and nearby stored visits as intervals, each with its ``visit_start``."""
        intervals_df = aggregate_by(
            history.new.filter("slots IS NULL"),
            ["resolved_user_id", "slot"],
            since="min(event_timestamp)",
            until="max(event_timestamp)",
            **{
                f"slot_{name}": f"count_if({cond})"
                for name, cond in self._COUNTED.items()
            },
            is_new="true",
        )
        if not history.all_new and (days := history.periods(before=1, after=1)):
            # A visit's period is the day it ends, which never decreases.
            covers_day = f"day BETWEEN {epoch_day('visit_start')} AND period"
            days_sql = ", ".join(map(str, days))
            predicate = f"period >= {days[0]} AND exists(array({days_sql}), day -> {covers_day})"
            stored_df = self.rows.matching(history.new, "resolved_user_id", predicate)
            existing_df = derive(
                stored_df, since="visit_start", until="visit_end", is_new="false"
            )
            intervals_df = union_all(
                [intervals_df, existing_df.drop("visit_start", "visit_end")]
            )
        window_spec = "PARTITION BY resolved_user_id ORDER BY since, is_new"
        prior_rows = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        is_same_visit = f"since <= max(until) OVER ({prior_rows}) + INTERVAL {self._IDLE_SECONDS} SECONDS"
        boundaries_df = derive(
            intervals_df, opens_at=f"IF({is_same_visit}, NULL, since)"
        )
        return derive(boundaries_df, visit_start=f"max(opens_at) OVER ({window_spec})")

    def _with_surplus(
        self, visits_df: DataFrame, multi_slot_ids: KeyedTable
    ) -> DataFrame:
        """Add each visit's overcount from event IDs that are duplicated across its slots."""
        first_slot = self._slot("visit_start")
        last_slot = self._slot("visit_end")
        min_slot = (
            aggregate_by(visits_df, [], slot=f"coalesce(min({first_slot}), 0)")
            .first()
            .slot
        )
        slots_df = project(
            visits_df, *self.keys, slot=f"explode(sequence({first_slot}, {last_slot}))"
        )
        events_df = multi_slot_ids.matching(
            visits_df, "resolved_user_id", f"slot >= {min_slot}"
        )
        duplicates_df = aggregate_by(
            events_df.join(slots_df, ["resolved_user_id", "slot"]),
            [*self.keys, "event_id", "as_purchase"],
            surplus="count(*) - 1",
        )
        sum_exprs = {
            f"surplus_{n}": f"sum(IF({cond}, surplus, 0))"
            for n, cond in self._COUNTED.items()
        }
        return visits_df.join(
            aggregate_by(duplicates_df, self.keys, **sum_exprs), list(self.keys), "left"
        )

    def _slot(self, timestamp: str) -> str:
        return f"floor({epoch_second(timestamp)} / {self._IDLE_SECONDS})"


class OfferDecisions(LiveTable):
    """An offer and a channel for each add-to-cart event, looked up in the ``offers`` table.

    Micro-batches never read earlier decisions. For duplicate events, the table keeps the first
    decision and the earliest timestamp.
    """

    name = "offer_decisions"
    keys = ("event_id", "customer_id")
    merged_row = """struct(
        event_id, customer_id, min(event_timestamp) AS event_timestamp,
        min_by(decision, _write) AS decision, false AS _deleted, min(_write) AS _write
    )"""

    @property
    def offers(self) -> Table:
        """Recommendations, one row per customer. Each micro-batch reads the latest version."""
        return self.own.table("offers")

    def refresh_offers(self, as_of: datetime) -> None:
        """Rebuild the offers table from the full input. Existing decisions are unchanged."""
        activation_df = activation_rows(Models(self.spark, self.data_dir, as_of))
        self.offers.replace(activation_df.select("customer_id", *RECOMMENDATIONS))

    def prepare(self, as_of: datetime) -> None:
        if not self.offers.writes():
            self.refresh_offers(as_of)

    def changes(self) -> DataFrame:
        events_df = self.clean_stream(
            CLICKSTREAM, "customer_id", "event_timestamp", "event_type"
        )
        return events_df.filter(
            f"{is_event('add_to_cart')} AND customer_id != '' AND event_timestamp IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cart_adds_df = aggregate_by(
            batch_df, self.keys, event_timestamp="min(event_timestamp)"
        )
        defaults = {
            "is_known": False,
            "recommended_offer_type": DEFAULT_OFFER,
            "recommended_channel": DEFAULT_CHANNEL,
        }
        enriched_df = lookup_join(
            cart_adds_df,
            derive(self.offers.read(), is_known="true"),
            "customer_id",
            "left",
        )
        decision_expr = f"struct({', '.join(defaults)})"
        self.rows.upsert(
            project(
                enriched_df.fillna(defaults),
                *self.keys,
                "event_timestamp",
                decision=decision_expr,
            )
        )

    def read(self) -> DataFrame:
        return self.rows.read().select(*self.keys, "event_timestamp", "decision.*")
