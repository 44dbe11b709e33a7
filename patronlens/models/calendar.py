"""A continuous date spine for reporting time series metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.expressions import literal
from patronlens.operators.frames import project

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)


def time_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return one ``date_day`` row per day from ``start`` to ``end``, inclusive."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return project(days, date_day=f"date_add({literal(start)}, int(id))")
