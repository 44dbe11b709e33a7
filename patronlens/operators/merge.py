"""Incremental merge operators: high-water mark filter, upsert and SCD Type 2."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.expressions import literal
from patronlens.operators.frames import derive, project


def filter_newer_than_stored(
    source: DataFrame, source_ts_col: str, target: DataFrame, target_ts_col: str
) -> DataFrame:
    """Return source rows newer than the target's high-water mark; none if the target is empty."""
    return source.filter(
        F.col(source_ts_col) > target.agg(F.max(target_ts_col)).scalar()
    )


def align_schema(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Cast ``target`` to the schema of ``updates``.

    Missing columns are filled with nulls and extra columns are dropped.
    """
    target_cols = set(target.columns)
    return project(
        target,
        **{
            name: f"CAST({f'`{name}`' if name in target_cols else 'NULL'} AS {data_type})"
            for name, data_type in updates.dtypes
        },
    )


def upsert(target: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Update or insert rows by key, without deletes. The result has the schema of ``updates``."""
    if target is None:
        return updates
    old = project(align_schema(target, updates), key, _old="struct(*)")
    new = project(updates, key, _new="struct(*)")
    return project(old.join(new, key, "full"), _row="coalesce(_new, _old)").select(
        "_row.*"
    )


def merge_scd2(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge a snapshot into a Type 2 slowly changing dimension.

    A key's open version is closed when a tracked column changes or the key is missing from the
    snapshot. Snapshot keys left without an open version get a new one. Rerunning the same ``as_of``
    with different data replaces that run's versions. The merge fails if it would close a version
    before its ``valid_from``.
    """
    run_ts = literal(as_of)
    candidates = derive(
        snapshot,
        valid_from=run_ts,
        valid_to="CAST(NULL AS TIMESTAMP_NTZ)",
        updated_at=run_ts,
        scd_id=f"md5(concat({key}, '|', {literal(as_of.isoformat())}))",
    )
    if history is None:
        return candidates

    history = history.selectExpr(*candidates.columns)
    old = project(history.filter("valid_to IS NULL"), key, _old="struct(*)")
    new = project(candidates, key, _new="struct(*)")
    is_unchanged = " AND ".join(
        f"_old.{name} <=> _new.{name}" for name in (key, *tracked_cols)
    )
    valid_to = F.expr(
        f"IF(_old.valid_from > {run_ts}, raise_error('The history already has a later run'), {run_ts})"
    )
    versions = F.when(F.expr(is_unchanged), F.array("_old")).otherwise(
        F.array(F.col("_old").withField("valid_to", valid_to), "_new")
    )
    merged = old.join(new, key, "full").select(F.inline(versions))
    valid_versions = merged.filter(
        "valid_from IS NOT NULL AND NOT valid_from <=> valid_to"
    )
    return history.filter("valid_to IS NOT NULL").unionByName(valid_versions)
