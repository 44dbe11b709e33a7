"""Refresh one stored table at a time: a mart, a feature table or the profile history."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, RunSeries, month_start, run_label
from patronlens.functions.dates import days_until
from patronlens.functions.expressions import literal
from patronlens.models import features
from patronlens.models.catalog import TIME_COLUMNS, WIDE_PROFILE, Models
from patronlens.models.history import advance_history, replay_history
from patronlens.models.rules import IS_VALID_ORDER, MISSING_RECENCY_DAYS, has_status
from patronlens.operators.frames import project, aggregate_by
from patronlens.operators.merge import filter_newer_than_stored, upsert
from patronlens.quality.checks import Check, DataQualityError, run_checks
from patronlens.quality.suites import FEATURE_TABLES
from patronlens.session import run_concurrently
from patronlens.sources.feeds import CUSTOMERS, ORDERS, TRANSACTIONS
from patronlens.sources.folders import materialize
from patronlens.sources.readers import SEGMENT_TABLE, read_raw
from patronlens.sources.store import PRODUCTION, Store, Table

HISTORY_TABLE = "snap_customer_profile"

# Maps each published table to the column summed for its control total.
CONTROL_TOTALS = {
    "dim_customers": "loyalty_tier_rank",
    "fct_orders": "net_revenue",
    "fct_transactions": "amount",
    "fct_campaigns": "conversion_amount",
    "fct_customer_value": "customer_value_score",
    "feat_customer_segmentation": "monetary_norm",
    "feat_fraud_behavior": "fraud_signal_count",
    "feat_personalization": "churn_risk_score",
    HISTORY_TABLE: "loyalty_tier_rank",
    SEGMENT_TABLE: "value_score_max",
    "time_spine": None,
}

# The (columns, tests) that must pass before a table is published individually.
_QUALITY_GATES = {
    "dim_customers": (("customer_id", "customer_sk"), ("unique", "not_null")),
    "feat_customer_segmentation": (
        features.SEGMENTATION_NORMS,
        ("not_null", "in_range"),
    ),
}

# Each fact table contains every row of its staging view and every column the profile reads.
_STAGING_VIEW_BY_FACT = {
    "fct_orders": "stg_orders",
    "fct_transactions": "stg_transactions",
    "fct_campaigns": "stg_campaigns",
}

_log = logging.getLogger(__name__)


def get_model_layer(model: str) -> str:
    """Return the store layer that a model belongs to."""
    if model in (WIDE_PROFILE, SEGMENT_TABLE):
        return "STAGE"
    return {"stg": "STAGE", "feat": "FEATURES", "snap": "CORE"}.get(
        model.split("_")[0], "MART"
    )


def get_model_table(store: Store, model: str, environment: str = PRODUCTION) -> Table:
    """Return a model's table in the given environment. Writing to it never adds a shuffle."""
    layer = get_model_layer(model)
    layout = "unsorted" if layer == "STAGE" else "sorted"
    return store.schema(layer, environment).table(
        model, None, TIME_COLUMNS.get(model), layout
    )


def control_total_exprs(model: str) -> dict[str, str]:
    """Return the aggregate expressions used to reconcile two versions of a table."""
    column = CONTROL_TOTALS.get(model)
    total_expr = f"double(coalesce(sum({column}), 0))" if column else "double(NULL)"
    return {"row_count": "count(*)", "control_total": total_expr}


def build_table_contents(
    models: Models, model: str, table: Table, full_refresh: bool = False
) -> DataFrame:
    """Build the full contents of a model's table for this run.

    The history is always updated incrementally. Feature tables upsert the profiles refreshed
    after their latest stored row, unless ``full_refresh`` is set. Other tables are fully rebuilt.
    """
    if model == HISTORY_TABLE:
        return advance_history(
            table.read_if_written(), models["stg_customers"], models.as_of
        )
    model_df = models[model]
    stored_df = (
        table.read_if_written()
        if model in FEATURE_TABLES and not full_refresh
        else None
    )
    if stored_df is None or stored_df.isEmpty():
        return model_df
    updates_df = filter_newer_than_stored(
        model_df, "feature_created_at", stored_df, "feature_created_at"
    )
    return upsert(stored_df, updates_df, "customer_id")


def refresh_table(
    models: Models,
    model: str,
    store: Store,
    environment: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Write one model to the store.

    A table with a quality gate is written once and committed only if the written files pass.
    """
    table = get_model_table(store, model, environment)
    quality_gate = (
        partial(_enforce_quality_gate, model) if model in _QUALITY_GATES else None
    )
    contents_df = build_table_contents(models, model, table, full_refresh)
    return table.replace(contents_df, run_label(models.as_of), approve=quality_gate)


def refresh_base_marts(models: Models, store: Store, environment: str) -> None:
    """Refresh the customer dimension and the order, payment and campaign fact tables.

    The stored facts then replace their staging views in ``models``, so the profile reads all four
    tables from the store instead of staging their feeds again.
    """
    marts = ["dim_customers", *_STAGING_VIEW_BY_FACT]
    refresh = partial(refresh_table, models, store=store, environment=environment)
    models.stored.update(
        zip(marts, run_concurrently(store.spark, refresh, marts), strict=True)
    )
    models.stored.update(
        {view: models.stored[mart] for mart, view in _STAGING_VIEW_BY_FACT.items()}
    )


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Replace the customer dimension if both of its keys are unique and non-null."""
    models = Models(spark, data_dir, as_of)
    store = Store.at(spark, store_dir)
    return refresh_table(models, "dim_customers", store, environment)


def fct_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Replace the order fact table and warn about rows with unknown customers."""
    models = Models(spark, data_dir)
    store = Store.at(spark, store_dir)
    return _refresh_facts(models, "fct_orders", store, environment)


def fct_transactions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Replace the payment fact table and warn about rows with unknown customers."""
    models = Models(spark, data_dir)
    store = Store.at(spark, store_dir)
    return _refresh_facts(models, "fct_transactions", store, environment)


def fct_campaigns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Replace the campaign response fact table and warn about rows with unknown customers."""
    models = Models(spark, data_dir)
    store = Store.at(spark, store_dir)
    return _refresh_facts(models, "fct_campaigns", store, environment)


def feat_customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Upsert the segmentation features if all scaled features are non-null and within [0, 1]."""
    models = Models(spark, data_dir, as_of)
    store = Store.at(spark, store_dir)
    return refresh_table(
        models, "feat_customer_segmentation", store, environment, full_refresh
    )


def feat_fraud_behavior(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Upsert each customer's payment, card, device, location and velocity signals."""
    models = Models(spark, data_dir, as_of)
    store = Store.at(spark, store_dir)
    return refresh_table(
        models, "feat_fraud_behavior", store, environment, full_refresh
    )


def feat_personalization(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Upsert each customer's preferences, tiers and recommended actions."""
    models = Models(spark, data_dir, as_of)
    store = Store.at(spark, store_dir)
    return refresh_table(
        models, "feat_personalization", store, environment, full_refresh
    )


def snap_customer_profile(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    months_back: int = 2,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Update the profile history with pending snapshots at prior month starts and at ``as_of``."""
    table = get_model_table(Store.at(spark, store_dir), HISTORY_TABLE, environment)
    for run_time in _get_pending_runs(table, as_of, months_back):
        models = Models(spark, data_dir, run_time, replay=True)
        table.replace(
            build_table_contents(models, HISTORY_TABLE, table), run_label(run_time)
        )
    return table.read()


def customer_history_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = 365,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Backfill the profile history by replaying daily runs over the raw change log."""
    runs = RunSeries.daily(as_of, days_back + 1)
    history_df = replay_history(read_raw(spark, data_dir, CUSTOMERS), runs)
    return get_model_table(
        Store.at(spark, store_dir), f"{HISTORY_TABLE}_backfill", environment
    ).replace(history_df)


def feat_segmentation_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    months_back: int = 1,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Upsert the segmentation features that depend only on customers and orders, once per run.

    Runs occur at prior month starts and at ``as_of``. Rows are never deleted: a customer who
    becomes inactive keeps their last row, which is not rescaled.
    """
    table = get_model_table(
        Store.at(spark, store_dir), "feat_order_segmentation", environment
    )
    scaled_features = {
        name: features.SCALED_FEATURES[name]
        for name in ("frequency_norm", "recency_norm")
    }
    for run_time in _get_pending_runs(table, as_of, months_back):
        models = Models(spark, data_dir, run_time, replay=True)
        orders_df = models.staged(ORDERS, ["customer_id", "order_date", "order_status"])
        order_stats_df = aggregate_by(
            orders_df.filter(IS_VALID_ORDER),
            ["customer_id"],
            total_orders="count(*)",
            recency_days=days_until("max(order_date)", run_time),
        )
        customers_df = (
            models["stg_customers"]
            .filter("is_active")
            .select("customer_id", "loyalty_tier_rank")
            .join(order_stats_df, "customer_id", "left")
            .fillna({"total_orders": 0, "recency_days": MISSING_RECENCY_DAYS})
        )
        updates_df = project(
            features.scale_features(materialize(customers_df), scaled_features),
            *order_stats_df.columns,
            *scaled_features,
            loyalty_norm=features.LOYALTY_NORM,
            feature_created_at=literal(run_time),
        )
        table.replace(
            upsert(table.read_if_written(), updates_df, "customer_id"),
            run_label(run_time),
        )
    return table.read()


def feat_fraud_schema_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Evolve the payment rates schema from refund to chargeback rate without a full rebuild.

    The run at the start of the previous month writes the old schema, and the run at ``as_of``
    writes the new one.
    """
    table = get_model_table(
        Store.at(spark, store_dir), "feat_payment_rates", environment
    )
    old_rates = {"failed_txn_rate": "failed", "refund_rate": "refunded"}
    new_rates = {"failed_txn_rate": "failed", "chargeback_rate": "chargeback"}
    for run_time in _get_pending_runs(table, as_of, months_back=1):
        models = Models(spark, data_dir, run_time, replay=True)
        rates_df = refresh_payment_rates(
            table.read_if_written(),
            models,
            new_rates if run_time == as_of else old_rates,
        )
        table.replace(rates_df, run_label(run_time))
    return table.read()


def refresh_payment_rates(
    stored: DataFrame | None, models: Models, status_by_rate: dict[str, str]
) -> DataFrame:
    """Upsert rates for customers with a payment loaded after the latest stored row."""
    rates_df = aggregate_by(
        models.staged(TRANSACTIONS, ["customer_id", "payment_status", "_loaded_at"]),
        ["customer_id"],
        total_transactions="count(*)",
        **{
            name: f"count_if({has_status(status)}) / count(*)"
            for name, status in status_by_rate.items()
        },
        feature_created_at=literal(models.as_of),
        last_load="max(_loaded_at)",
    )
    if stored is not None:
        rates_df = filter_newer_than_stored(
            rates_df, "last_load", stored, "feature_created_at"
        )
    return upsert(stored, rates_df.drop("last_load"), "customer_id")


def _get_pending_runs(
    table: Table, as_of: datetime, months_back: int
) -> list[datetime]:
    """Return the run times (prior month starts and ``as_of``) after the table's last run."""
    run_times = [
        *(month_start(as_of, offset) for offset in range(months_back, 0, -1)),
        as_of,
    ]
    latest_label = max((write.label for write in table.writes()), default="")
    return [run_time for run_time in run_times if run_label(run_time) > latest_label]


def _refresh_facts(
    models: Models, model: str, store: Store, environment: str
) -> DataFrame:
    stored_df = refresh_table(models, model, store, environment)
    unmatched_count = stored_df.filter("customer_sk IS NULL").count()
    if unmatched_count:
        _log.warning("%s has %d rows of unknown customers", model, unmatched_count)
    return stored_df


def _enforce_quality_gate(model: str, rows: DataFrame) -> None:
    columns, tests = _QUALITY_GATES[model]
    checks = [Check(model, column, test) for column in columns for test in tests]
    failed_checks = run_checks(checks, lambda _: rows).filter("failures > 0").collect()
    if failed_checks:
        failed_names = ", ".join(
            f"{row.test} on {row.column_name}" for row in failed_checks
        )
        raise DataQualityError(f"{model} fails {failed_names}")
