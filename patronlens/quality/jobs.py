"""Entry points for data quality reports. Failed checks are reported and never raise an error."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF
from patronlens.models.catalog import WIDE_PROFILE, Models
from patronlens.models.rules import ORDER_FACT_COLUMNS
from patronlens.operators.frames import union_all
from patronlens.quality import custom, raw_tables, suites
from patronlens.quality.checks import get_required_columns, run_checks
from patronlens.sources.feeds import CUSTOMERS, FEEDS, ORDERS, Feed
from patronlens.sources.readers import SEGMENT_TABLE, read_raw


def verify_raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table to verify a load."""
    return _union_feed_reports(spark, data_dir, raw_tables.row_count)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each raw table's latest load time with its freshness thresholds."""
    return _union_feed_reports(
        spark, data_dir, partial(raw_tables.freshness, as_of=as_of)
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each raw table, distinguishing redelivered rows from updates."""
    return _union_feed_reports(spark, data_dir, raw_tables.duplicate_keys)


def staging_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows staged, superseded by a newer version or dropped as incomplete."""
    return _union_feed_reports(spark, data_dir, raw_tables.row_accounting)


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the facts that have no matching customer, order or product."""
    return raw_tables.orphan_references(partial(read_raw, spark, data_dir))


def dq_source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column checks on the raw tables, before any cleaning."""
    return _run_core_checks(Models(spark, data_dir), suites.SOURCE_TABLES)


def dq_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core checks on the seven staging views."""
    return _run_core_checks(Models(spark, data_dir), suites.STAGING_TABLES)


def dq_intermediate_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the core checks on the five per-customer aggregates."""
    return _run_core_checks(Models(spark, data_dir, as_of), suites.AGGREGATE_TABLES)


def dq_mart_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the core checks on the customer dimension and the four fact tables."""
    return _run_core_checks(Models(spark, data_dir, as_of), suites.MART_TABLES)


def dq_feature_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the core checks on the three feature tables, mainly to validate scaled features."""
    models = Models(spark, data_dir, as_of)
    models.compute_once(WIDE_PROFILE)
    return _run_core_checks(models, suites.FEATURE_TABLES)


def dq_all_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run every declared column check, from raw tables to feature tables, and return one report."""
    models = Models(spark, data_dir, as_of)
    models.compute_once(*suites.STAGING_TABLES)
    models.compute_once(*suites.AGGREGATE_TABLES)
    models.compute_once(WIDE_PROFILE)
    relations = [
        *suites.SOURCE_TABLES,
        *suites.STAGING_TABLES,
        *suites.AGGREGATE_TABLES,
        *suites.MART_TABLES,
        *suites.FEATURE_TABLES,
        "time_spine",
    ]
    return run_checks(suites.get_declared_checks(relations), models.__getitem__)


def dq_singular_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail the order revenue, duplicate customer and segment checks."""
    models = Models(spark, data_dir)
    return union_all(
        [
            custom.negative_revenue(models.staged(ORDERS, ORDER_FACT_COLUMNS)),
            custom.duplicate_customers(models.staged(CUSTOMERS, [])),
            custom.invalid_segments(models[SEGMENT_TABLE]),
        ]
    )


def _union_feed_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(report(read_raw(spark, data_dir, feed), feed) for feed in FEEDS)


def _run_core_checks(models: Models, relations: Iterable[str]) -> DataFrame:
    checks = suites.get_declared_checks(relations, core_only=True)
    tables = {
        name: models.narrowed(name, columns)
        for name, columns in get_required_columns(checks).items()
    }
    return run_checks(checks, tables.__getitem__)
