"""A catalog of all models by name, bound to one input directory and one run time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, days_before, run_label
from patronlens.functions.dates import in_last_days
from patronlens.models import (
    affinity,
    features,
    marts,
    orders,
    payments,
    sessions,
    views,
)
from patronlens.models.calendar import time_spine
from patronlens.models.profile import (
    PUBLISHED_COLUMNS,
    build_profile,
    prune_profile_input,
)
from patronlens.models.staging import (
    filter_loaded_as_of,
    stage,
    stage_in_place,
    filter_to_run,
)
from patronlens.operators.frames import select_in_order
from patronlens.session import run_concurrently
from patronlens.sources import folders
from patronlens.sources.feeds import (
    CAMPAIGNS,
    CLICKSTREAM,
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TRANSACTIONS,
    Feed,
)
from patronlens.sources.readers import SEGMENT_TABLE, read_raw, read_segments
from patronlens.sources.store import COMPRESSION, Table

# Models materialized for a single job use the same compression as stored tables.
materialize = partial(folders.materialize, compression=COMPRESSION)

STAGING_VIEWS = {
    CUSTOMERS: "stg_customers",
    ORDERS: "stg_orders",
    ORDER_ITEMS: "stg_order_items",
    TRANSACTIONS: "stg_transactions",
    CLICKSTREAM: "stg_events",
    CAMPAIGNS: "stg_campaigns",
    PRODUCTS: "stg_products",
}

# The timestamp column used to partition each large table by month when it is stored.
TIME_COLUMNS = {
    "stg_orders": "order_date",
    "fct_orders": "order_date",
    "stg_transactions": "transaction_date",
    "fct_transactions": "transaction_date",
    "stg_events": "event_timestamp",
    "fct_campaigns": "sent_at",
}

# The published profile plus the extra columns that the feature tables read.
WIDE_PROFILE = "customer_profile"
_WIDE_COLUMNS = list(
    dict.fromkeys(
        [*PUBLISHED_COLUMNS, *features.FRAUD_INPUT, *features.PERSONALIZATION_INPUT]
    )
)


class Models:
    """A model catalog in which ``models[name]`` returns the DataFrame for that model.

    Models are computed from the raw tables, reusing any dependencies already in ``stored``. With
    ``replay``, they read only the records that had been loaded by ``as_of``.

    ``data_dir`` may also be the ``STAGE`` directory of a build. In that case its staged tables are
    reused, as is its profile if it was built for the same run time.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: datetime = DEFAULT_AS_OF,
        replay: bool = False,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.replay = replay
        self.stored: dict[str, DataFrame] = {}
        self._stagings: dict[Feed, DataFrame] = {}
        self._shared: _SharedStaging | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored[name] if name in self.stored else _DEFINITIONS[name](self)

    def register_views(self, *names: str) -> None:
        """Register the named models as temporary views for use in ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def narrowed(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Return a model with at least ``columns``, pruning its input where possible."""
        feed = next(
            (feed for feed, view in STAGING_VIEWS.items() if view == name), None
        )
        if feed and name not in self.stored and set(columns) <= set(feed.fields):
            return self.staged(feed, columns)
        return self.profile(columns) if name == "fct_customer_value" else self[name]

    def raw(self, feed: Feed) -> DataFrame:
        raw_df = read_raw(self.spark, self.data_dir, feed)
        return filter_loaded_as_of(raw_df, self.as_of) if self.replay else raw_df

    def staged(
        self, feed: Feed, columns: Collection[str], in_place: bool = False
    ) -> DataFrame:
        """Return a feed's key and staged ``columns``; see :func:`stage_in_place` for ``in_place``.

        A previously staged DataFrame is reused if it has the columns, so that a query over several
        models scans and shuffles the feed only once.
        """
        view = self._built(STAGING_VIEWS[feed])
        if view is not None:
            return select_in_order(
                view, [feed.key, *columns], **views.SHIPPING_COLUMN_RENAMES
            )
        existing_df = self._stagings.get(feed)
        if existing_df is not None and set(columns) <= set(existing_df.columns):
            return select_in_order(existing_df, [feed.key, *columns])
        stage_fn = stage_in_place if in_place else stage
        self._stagings[feed] = staged_df = stage_fn(self.raw(feed), feed, columns)
        return staged_df

    def recent(self, feed: Feed, columns: Collection[str], days: int) -> DataFrame:
        """Return :meth:`staged` rows for the last ``days``, pruning a built table's partitions."""
        name = STAGING_VIEWS[feed]
        table = Table(
            self.spark, f"{self.data_dir}/{name}", time_column=TIME_COLUMNS[name]
        )
        if name in self.stored or self.replay or not table.writes():
            staged_df = self.staged(feed, columns)
            return staged_df.filter(in_last_days(table.time_column, days, self.as_of))
        view = table.read_since(days_before(self.as_of, days))
        return select_in_order(
            view, [feed.key, *columns], **views.SHIPPING_COLUMN_RENAMES
        )

    def compute_once(self, *names: str) -> None:
        """Materialize models that several downstream models will read."""
        dfs = run_concurrently(self.spark, lambda name: materialize(self[name]), names)
        self.stored.update(zip(names, dfs, strict=True))

    def profile(self, columns: Sequence[str], reused: bool = False) -> DataFrame:
        """Return ``columns`` of the unified profile, materialized eagerly if ``reused`` is set."""
        stored_profile = self._built(WIDE_PROFILE, run_label(self.as_of))
        if stored_profile is not None:
            return select_in_order(stored_profile, columns)
        customers = self["dim_customers"]
        profile = build_profile(
            customers, self._staged_once, self.as_of, columns, self.stored
        )
        return materialize(profile) if reused else profile

    def _staged_once(
        self, columns_by_feed: Mapping[Feed, Sequence[str]]
    ) -> dict[Feed, DataFrame]:
        """Materialize staged feeds so that Spark does not repeat deduplication for every reader."""

        def materialize_feed(feed: Feed) -> DataFrame:
            if self._shared:
                return self._shared.at(self.as_of, feed, columns_by_feed[feed])
            staged_df = self.staged(feed, columns_by_feed[feed], in_place=True)
            if self._built(STAGING_VIEWS[feed]) is not None:
                return staged_df
            return materialize(prune_profile_input(staged_df, feed))

        return dict(
            zip(
                columns_by_feed,
                run_concurrently(self.spark, materialize_feed, columns_by_feed),
                strict=True,
            )
        )

    def _built(self, name: str, label: str = "*") -> DataFrame | None:
        if name in self.stored or self.replay:
            return self.stored.get(name)
        return Table(self.spark, f"{self.data_dir}/{name}").read_labelled(label)


class _SharedStaging:
    """Materializes each profile feed on first use and shares it across all replays."""

    def __init__(self, replays: Sequence[Models]) -> None:
        self._runs = [models.as_of for models in replays]
        self._latest = max(replays, key=lambda models: models.as_of)
        self._spans: dict[tuple[Feed, frozenset[str]], DataFrame] = {}

    def at(self, run: datetime, feed: Feed, columns: Collection[str]) -> DataFrame:
        """Return a feed's staged profile input as of ``run``."""
        cache_key = feed, frozenset(columns)
        if cache_key not in self._spans:
            versioned_df = stage_in_place(
                self._latest.raw(feed), feed, columns, self._runs
            )
            self._spans[cache_key] = materialize(
                prune_profile_input(versioned_df, feed)
            )
        return filter_to_run(self._spans[cache_key], run)


def share_staging(replays: Sequence[Models]) -> None:
    """Let a small number of replays of one input directory stage their profile feeds only once."""
    if not all(
        models.replay and models.data_dir == replays[0].data_dir for models in replays
    ):
        raise ValueError(
            "Only replays of the same input folder can share their staging"
        )
    shared = _SharedStaging(replays)
    for models in replays:
        models._shared = shared


def read_staged(
    spark: SparkSession, data_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    """Read a feed's key and staged ``columns`` from the input directory."""
    return Models(spark, data_dir).staged(feed, columns)


def _stage_full_feed(models: Models, feed: Feed) -> DataFrame:
    """Stage all columns of a feed.

    Customers and products are resent on every change, so they gain little from in-place staging.
    """
    return models.staged(feed, feed.fields, in_place=feed not in (CUSTOMERS, PRODUCTS))


def _payment_behaviour(models: Models, columns: Sequence[str]) -> DataFrame:
    transactions = models.staged(TRANSACTIONS, payments.PAYMENT_INPUT)
    return payments.payment_behaviour(transactions, models.as_of).selectExpr(*columns)


def _affinity_input(models: Models) -> list[DataFrame]:
    return [
        models.staged(ORDERS, affinity.BUYER_INPUT),
        models.staged(ORDER_ITEMS, affinity.LINE_INPUT),
        models.staged(CLICKSTREAM, affinity.VIEW_INPUT),
    ]


_DEFINITIONS: dict[str, Callable[[Models], DataFrame]] = {
    **{feed.table: lambda m, feed=feed: m.raw(feed) for feed in FEEDS},
    SEGMENT_TABLE: lambda m: read_segments(m.spark, m.data_dir),
    "time_spine": lambda m: time_spine(m.spark),
    "stg_customers": lambda m: views.customer_view(
        _stage_full_feed(m, CUSTOMERS), m.as_of
    ),
    "stg_orders": lambda m: views.order_view(_stage_full_feed(m, ORDERS)),
    "stg_order_items": lambda m: views.item_view(_stage_full_feed(m, ORDER_ITEMS)),
    "stg_transactions": lambda m: views.transaction_view(
        _stage_full_feed(m, TRANSACTIONS)
    ),
    "stg_events": lambda m: views.event_view(_stage_full_feed(m, CLICKSTREAM)),
    "stg_campaigns": lambda m: views.campaign_view(_stage_full_feed(m, CAMPAIGNS)),
    "stg_products": lambda m: views.product_view(_stage_full_feed(m, PRODUCTS)),
    "customer_order_features": lambda m: orders.order_features(
        m.staged(ORDERS, orders.ORDER_INPUT),
        m.staged(ORDER_ITEMS, ["order_id", "category"]),
        m.as_of,
    ),
    "customer_payment_features": lambda m: _payment_behaviour(
        m, payments.PAYMENT_FEATURE_COLUMNS
    ),
    "customer_fraud_signals": lambda m: _payment_behaviour(
        m, payments.FRAUD_SIGNAL_COLUMNS
    ),
    "customer_session_features": lambda m: sessions.build_session_features(
        m.staged(CLICKSTREAM, sessions.SESSION_INPUT_COLUMNS), m.as_of
    ),
    "category_affinity": lambda m: affinity.score_categories(*_affinity_input(m)),
    "customer_top_categories": lambda m: affinity.top_categories(*_affinity_input(m)),
    "dim_customers": lambda m: marts.customer_dimension(m["stg_customers"]),
    "fct_orders": lambda m: marts.order_facts(m["stg_orders"], m.staged(CUSTOMERS, [])),
    "fct_transactions": lambda m: marts.transaction_facts(
        m["stg_transactions"], m.staged(CUSTOMERS, [])
    ),
    "fct_campaigns": lambda m: marts.campaign_facts(
        m["stg_campaigns"], m.staged(CUSTOMERS, [])
    ),
    WIDE_PROFILE: lambda m: m.profile(_WIDE_COLUMNS),
    "fct_customer_value": lambda m: m.profile(PUBLISHED_COLUMNS),
    "feat_customer_segmentation": lambda m: features.segmentation_features(
        m.profile(features.SEGMENTATION_INPUT, reused=True)
    ),
    "feat_fraud_behavior": lambda m: features.fraud_features(
        m.profile(features.FRAUD_INPUT)
    ),
    "feat_personalization": lambda m: features.personalization_features(
        m.profile(features.PERSONALIZATION_INPUT)
    ),
}
