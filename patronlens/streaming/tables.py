"""Stored tables that support incremental micro-batch updates without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.sources.store import Table

# Once a table has this many writes, the most recent ones are compacted into a single write.
FOLD_AFTER_WRITES = 32

LATEST_CHANGE_EXPR = "max_by(struct(*), _write)"


def _compact_small_writes(
    table: Table, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact recent writes to limit the number of directories.

    An older write is included only if it covers no more batches than the newer ones combined, so
    each row is rewritten a logarithmic number of times rather than on every compaction.
    """
    writes = table.current_writes()
    if len(writes) < FOLD_AFTER_WRITES:
        return
    batch_counts = [write.number - write.since + 1 for write in writes]
    start = len(writes) - 2
    while start and batch_counts[start - 1] <= sum(batch_counts[start:]):
        start -= 1
    table.replace(
        merge(table.read_writes(writes[start:])), "folded", writes[start].since
    )


class KeyedTable:
    """A merge-on-read table: changes are appended, then aggregated per key with ``merge_expr``.

    By default the latest change wins, which makes upserts idempotent, so a failed batch can be
    retried. Compacted files are sorted by ``period`` if that column exists.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], merge_expr: str = LATEST_CHANGE_EXPR
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self._merged_row = merge_expr

    def upsert(
        self, changes: DataFrame, deleted: str = "false", label: str = "rows"
    ) -> None:
        """Upsert ``changes`` (at most one row per key). Rows matching ``deleted`` are tombstones."""
        versioned_changes = derive(
            changes, _deleted=deleted, _write=str(self.table.next_number())
        )
        self.table.append(versioned_changes, label)
        _compact_small_writes(
            self.table, lambda rows: _rebalance_by_period(self._last_changes(rows))
        )

    def read(self) -> DataFrame:
        writes = self.table.current_writes()
        if not writes:
            raise FileNotFoundError(f"No batch has reached {self.table.path} yet")
        changes = self.table.read_writes(writes)
        return _drop_tombstones(
            self._last_changes(changes) if len(writes) > 1 else changes
        )

    def matching(
        self, wanted: DataFrame, key: str, scan_filter: str
    ) -> DataFrame | None:
        """Return the current rows whose ``key`` is in ``wanted``, or None before the first write.

        Only changes that satisfy ``scan_filter`` are scanned. If one change to a key satisfies the
        filter, all later changes to that key must satisfy it too.
        """
        changes = self.table.read_if_written()
        if changes is None:
            return None
        matched_changes = changes.filter(scan_filter).join(
            wanted.select(key).distinct(), key, "left_semi"
        )
        return _drop_tombstones(self._last_changes(matched_changes))

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        return aggregate_by(changes, self.keys, _row=self._merged_row).select("_row.*")


def _drop_tombstones(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.filter("NOT _deleted").drop("_deleted", "_write")


def _rebalance_by_period(rows: DataFrame) -> DataFrame:
    if "period" not in rows.columns:
        return rows
    return rows.hint("rebalance", "period").sortWithinPartitions("period")


class BatchWithHistory:
    """A micro-batch and its stream's full history, for recomputing results affected by late data.

    Each row has an integer event-time ``period``. Results are recomputed only for the keys in the
    batch and the periods near it. Files are sorted by period so that Parquet data skipping can
    prune the rest.
    """

    def __init__(self, batch: DataFrame, history: DataFrame) -> None:
        self.new = batch
        self.everything = history

    @classmethod
    def record(cls, log: Table, batch: DataFrame, batch_id: int) -> BatchWithHistory:
        """Append a batch to the log, unless a previous attempt already wrote it."""
        _compact_small_writes(log, _rebalance_by_period)
        logged_batch = log.read_labelled(f"batch{batch_id}")
        if logged_batch is None:
            logged_batch = log.append(
                batch.sortWithinPartitions("period"), f"batch{batch_id}"
            )
        else:
            # Force evaluation: Spark commits streaming state only if each attempt computes its batch.
            batch.write.format("noop").mode("append").save()
        return cls(logged_batch, log.read() if batch_id else logged_batch)

    @property
    def all_new(self) -> bool:
        """Whether this is the first batch, which needs no history lookup."""
        return self.new is self.everything

    @cached_property
    def _new_periods(self) -> list[int]:
        # Safe to collect: the number of distinct periods is bounded by the event-time range.
        return [
            row.period
            for row in self.new.select("period").dropna().distinct().collect()
        ]

    def periods(self, before: int = 0, after: int = 0) -> list[int]:
        """Return the batch's periods, each extended by ``before`` and ``after``, in sorted order."""
        offsets = range(-before, after + 1)
        return sorted(
            {period + offset for period in self._new_periods for offset in offsets}
        )

    def near(
        self,
        rows: DataFrame,
        affected_rows: DataFrame,
        key: str,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Return the rows that match an affected row on ``key`` and fall within its period window.

        The scan is limited to the same window around the batch's own periods.
        """
        if self.all_new:
            return rows
        period_range_expr = f"explode(sequence(period - {before}, period + {after}))"
        affected_keys = project(affected_rows, key, period=period_range_expr).distinct()
        candidates = rows.filter(rows["period"].isin(self.periods(before, after)))
        return candidates.join(affected_keys, [key, "period"], "left_semi")
