"""Spark session configuration and helpers for running jobs concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Streams accept arbitrarily late data, so their state must be stored off-heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Many-to-one joins and graph blocks rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The profile alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    **STREAM_SETTINGS,
}

_MAX_CONCURRENT_JOBS = 8


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing come from ``spark-submit``."""
    conf = SparkConf().setAll(list({**SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("patronlens").config(conf=conf).getOrCreate()


@contextmanager
def with_settings(frame: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in an isolated session so ``settings`` do not affect concurrent jobs."""
    spark = frame.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    frame.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def in_background(
    spark: SparkSession, threads: int = 1
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to background threads in the caller's job group.

    On exit, wait for all submitted actions and re-raise the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(threads) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one independent Spark action per item, so small jobs do not wait for large ones."""
    with in_background(spark, _MAX_CONCURRENT_JOBS) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
