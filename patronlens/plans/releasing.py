"""Publish individual tables to an environment and validate stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, month_start, run_label
from patronlens.functions.expressions import literal
from patronlens.models.catalog import WIDE_PROFILE, Models, share_staging
from patronlens.operators.frames import aggregate_by, union_all
from patronlens.plans import audit
from patronlens.plans.build import audit_table
from patronlens.plans.publishing import (
    control_total_exprs,
    get_model_layer,
    build_table_contents,
    get_model_table,
)
from patronlens.quality.checks import ERROR, get_required_columns, run_checks
from patronlens.quality.suites import FEATURE_TABLES, MART_TABLES, get_declared_checks
from patronlens.sources.folders import materialize
from patronlens.sources.store import PRODUCTION, Store, schema_name

PUBLISHED_TABLES = [*MART_TABLES, *FEATURE_TABLES]

_BUILD_TIMESTAMP_COLUMNS = ("refreshed_at", "feature_created_at")

_log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """A report with one row per check, and whether all error-severity checks passed."""

    report: DataFrame
    passed: bool


def check_stored_tables(
    store: Store,
    names: Sequence[str] = PUBLISHED_TABLES,
    environment: str = PRODUCTION,
    core_only: bool = True,
) -> Outcome:
    """Test marts and feature tables as they lie in the store, and audit the tests that fail.

    Nothing is rebuilt, so this finds stale or damaged rows too. References to customers are tested
    only if the environment has the customer dimension.
    """
    _validate_table_names(names)
    checks = [
        check
        for check in get_declared_checks(names, core_only)
        if not check.parent
        or get_model_table(store, check.parent, environment).writes()
    ]
    tables = {
        name: get_model_table(store, name, environment).read()
        for name in get_required_columns(checks)
    }
    report_df = materialize(run_checks(checks, tables.__getitem__, stored=True))
    audit.append_records(
        audit_table(store, environment), audit.failure_records(report_df)
    )
    return Outcome(report_df, report_df.filter(f"status = {literal(ERROR)}").isEmpty())


def publish_table(
    models: Models, name: str, store: Store, environment: str = PRODUCTION
) -> Outcome:
    """Replace one mart or upsert one feature table, then validate it. No other model is written."""
    _validate_table_names([name])
    table = get_model_table(store, name, environment)
    table.replace(build_table_contents(models, name, table), run_label(models.as_of))
    return check_stored_tables(store, [name], environment)


def publish_to_environment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    environment: str = "DEV",
) -> DataFrame:
    """Publish the profile and segmentation tables to production and to ``environment``.

    Production is built as of the start of the previous month. ``environment`` is built at
    ``as_of`` and also gets the order fact table. Returns one summary row per table and
    environment for comparison.
    """
    store = Store.at(spark, store_dir)
    profile_tables = ["fct_customer_value", "feat_customer_segmentation"]
    releases = [
        (PRODUCTION, month_start(as_of, 1), profile_tables),
        (environment, as_of, ["fct_orders", *profile_tables]),
    ]
    replay_models = [
        Models(spark, data_dir, run_time, replay=True) for _, run_time, _ in releases
    ]
    share_staging(replay_models)
    for (target, _, names), models in zip(releases, replay_models, strict=True):
        models.compute_once(WIDE_PROFILE)
        for name in names:
            if not publish_table(models, name, store, target).passed:
                _log.warning("%s has failed a test in %s", name, target)
    return union_all(
        _summarize_table(store, name, target)
        for target, _, names in releases
        for name in names
    )


def _summarize_table(store: Store, name: str, environment: str) -> DataFrame:
    df = get_model_table(store, name, environment).read()
    built_at_expr = next(
        (
            f"max({column})"
            for column in _BUILD_TIMESTAMP_COLUMNS
            if column in df.columns
        ),
        "NULL",
    )
    return aggregate_by(
        df,
        [],
        target_schema=literal(schema_name(get_model_layer(name), environment)),
        relation=literal(name),
        **control_total_exprs(name),
        built_at=f"CAST({built_at_expr} AS TIMESTAMP_NTZ)",
    )


def _validate_table_names(names: Sequence[str]) -> None:
    if not names or not set(names) <= set(PUBLISHED_TABLES):
        raise ValueError(
            f"Choose from the marts and feature tables: {', '.join(PUBLISHED_TABLES)}"
        )
