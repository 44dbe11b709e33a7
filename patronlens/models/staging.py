"""Deduplicate append-only raw feeds to the latest version of each record.

Rows with the same trimmed, lowercased ID are versions of one record. The version with the latest
``_loaded_at`` is kept, and a null timestamp counts as the latest. Ties are broken by taking the
greatest raw row, comparing columns from left to right, so the result never depends on row order.
If the selected version has a null required column, the record is dropped without falling back to
an older version.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from patronlens.clock import RunSeries
from patronlens.functions.expressions import all_not_null, case_when, literal
from patronlens.functions.text import lower_case
from patronlens.operators.frames import (
    derive,
    explode_rows,
    project,
    sort_aggregate_by,
    union_all,
)
from patronlens.operators.repeats import split_duplicate_candidates
from patronlens.sources.feeds import Feed


def version_struct_expr(feed: Feed, columns: Iterable[str]) -> str:
    """Return SQL that packs a raw row into a struct that sorts highest for the latest version.

    Columns after the last needed one could only break ties between versions that match on all
    needed columns. They are pruned, so they are neither read nor shuffled.
    """
    tiebreakers = [name for name in feed.fields if name != "_loaded_at"]
    needed_columns = {*columns, *feed.required} - {"_loaded_at"}
    struct_columns = tiebreakers[: max(map(tiebreakers.index, needed_columns)) + 1]
    return f"struct(_loaded_at IS NULL AS _untimed, _loaded_at, {', '.join(struct_columns)})"


def is_complete(feed: Feed, version: str = "version") -> str:
    """Return a SQL predicate checking that all required columns of a version are non-null."""
    return all_not_null(f"{version}.{name}" for name in feed.required)


def extract_versions(raw: DataFrame, feed: Feed, columns: Iterable[str]) -> DataFrame:
    """Project raw rows to ``record_id`` and ``version``, dropping rows with a null ID."""
    keyed = project(
        raw, record_id=lower_case(feed.key), version=version_struct_expr(feed, columns)
    )
    return keyed.filter("record_id IS NOT NULL")


def select_latest_versions(candidates: DataFrame) -> DataFrame:
    """Return the latest ``version`` for each ``record_id``.

    ``max`` is partially aggregated before the shuffle, so an ID with millions of duplicates
    shuffles only one row per input partition. This also works on streams, and on previously
    deduplicated rows combined with new versions.
    """
    return sort_aggregate_by(candidates, ["record_id"], version="max(version)")


def cleaning_exprs(feed: Feed, columns: Iterable[str]) -> dict[str, str]:
    """Return SQL that derives the staged key and columns from ``record_id`` and ``version``."""
    exprs = {
        name: feed.fields[name].staged(f"version.{name}")
        for name in (feed.key, *columns)
    }
    return {**exprs, feed.key: "record_id"}


def stage(raw: DataFrame, feed: Feed, columns: Collection[str]) -> DataFrame:
    """Return one cleaned row per complete record, with its key and the requested columns."""
    complete = select_latest_versions(extract_versions(raw, feed, columns)).filter(
        is_complete(feed)
    )
    return project(complete, **cleaning_exprs(feed, columns))


def stage_in_place(
    raw: DataFrame,
    feed: Feed,
    columns: Collection[str],
    runs: Collection[datetime] = (),
) -> DataFrame:
    """Return the same rows as :func:`stage` without sorting or shuffling single-version records.

    This takes three scans instead of one, which pays off when many columns are requested.

    A few replayed ``runs`` can share the same scans. Every version that any of them would have
    staged then appears once; use :func:`filter_to_run` to get the rows for a single run.
    """
    candidates, unique = split_duplicate_candidates(
        extract_versions(raw, feed, columns), ["record_id"]
    )
    if runs:
        complete = _compute_version_spans(candidates, unique, sorted(set(runs))).filter(
            is_complete(feed)
        )
        return project(
            complete, "_first_run", "_last_run", **cleaning_exprs(feed, columns)
        )
    complete = union_all([select_latest_versions(candidates), unique]).filter(
        is_complete(feed)
    )
    return project(complete, **cleaning_exprs(feed, columns))


def _compute_version_spans(
    candidates: DataFrame, unique: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Return each selected version with the first and last run in which it is current.

    ``runs`` must be in ascending order. The feed is append-only, so a version is current from the
    first run in which it is visible until a higher-sorting version supersedes it.
    """
    visibility = [
        f"version._untimed OR version._loaded_at <= {literal(run)}" for run in runs
    ]
    max_exprs = {
        f"_best{n}": f"max(version) FILTER (WHERE {cond})"
        for n, cond in enumerate(visibility)
    }
    span_ends = (
        {"version": f"nullif({latest}, {next_latest})", "_last_run": literal(run)}
        for run, (latest, next_latest) in zip(
            runs, pairwise([*max_exprs, "NULL"]), strict=True
        )
    )
    deduped = explode_rows(
        sort_aggregate_by(candidates, ["record_id"], **max_exprs),
        ["record_id"],
        span_ends,
    )
    spans = [
        deduped.filter("version IS NOT NULL"),
        derive(unique, _last_run=literal(runs[-1])),
    ]
    return derive(
        union_all(spans), _first_run=case_when(dict(zip(visibility, runs, strict=True)))
    )


def filter_to_run(spans: DataFrame, run: datetime) -> DataFrame:
    """Filter the multi-run output of :func:`stage_in_place` to a single run."""
    snapshot = spans.filter(f"{literal(run)} BETWEEN _first_run AND _last_run")
    return snapshot.drop("_first_run", "_last_run")


def clean_rows(raw: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Clean the given columns of every raw row, without deduplicating."""
    return project(raw, **{name: feed.fields[name].staged(name) for name in columns})


def filter_loaded_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return rows loaded at or before ``as_of``, plus rows with a null load timestamp."""
    return raw.filter(f"_loaded_at IS NULL OR _loaded_at <= {literal(as_of)}")


def stage_across_runs(
    raw: DataFrame, feed: Feed, columns: Sequence[str], runs: RunSeries
) -> DataFrame:
    """Stage a whole series of runs in a single pass over the raw feed.

    Each row is a version with the range of runs in which it is current: ``first_run`` (inclusive)
    to ``end_run`` (exclusive). Each window partition holds at most one row per run.
    """
    untimed_run = -1
    visible_from = runs.first_run_from("version._loaded_at")
    versions = derive(
        extract_versions(raw, feed, columns),
        _run=f"IF(version._untimed, {untimed_run}, {visible_from})",
    )
    latest_per_run = sort_aggregate_by(
        versions.filter(f"_run < {runs.count}"),
        ["record_id", "_run"],
        version="max(version)",
    )
    over_clause = "OVER (PARTITION BY xxhash64(record_id), record_id ORDER BY _run)"
    spans = derive(
        latest_per_run,
        end_run=f"lead(_run, 1, {runs.count}) {over_clause}",
        _outranked=f"min(_run) {over_clause} = {untimed_run} AND _run != {untimed_run}",
    )
    return project(
        spans.filter(f"NOT _outranked AND {is_complete(feed)}"),
        **cleaning_exprs(feed, columns),
        first_run="greatest(_run, 0)",
        end_run=f"IF(_run = {untimed_run}, {runs.count}, end_run)",
    )


def explode_runs(spans: DataFrame) -> DataFrame:
    """Explode each row of :func:`stage_across_runs` into one row per ``run`` in its range.

    Spark's size estimate ignores the rows added by the explode, so it could broadcast far more
    data than intended. The hint makes the next join on these rows, or on their aggregates, a
    sort-merge join.
    """
    exploded = derive(spans, run="explode(sequence(first_run, end_run - 1))")
    return exploded.drop("first_run", "end_run").hint("merge")
