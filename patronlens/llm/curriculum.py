"""Curriculum data mixing: interleave sources using weights that vary over training.

A schedule lists a source's weights at evenly spaced positions from the start (0) to the end (1) of
training, with linear interpolation between them. Its integral is the source's overall weight, which
determines its target word count. The cumulative area at a position determines how much of that
target should be consumed by then. Each source's documents are shuffled deterministically, in the
same order every epoch, and each is positioned where the cumulative target reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronlens.functions.expressions import literal
from patronlens.llm.frames import let, pack_record, running_total, unpack_record
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

_WORD = literal(r"[^\x20\x09-\x0D]+")

# Structs make null-safe join keys: they compare equal even when their fields are null.
_SOURCE = "struct(source)"
_DOCUMENT = "struct(doc_id, source, xxhash64(text) AS content)"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to sources, sorted by code point with nulls last."""
    if not schedules or any(
        len(weights) < 2 or min(weights) < 0 for weights in schedules
    ):
        raise ValueError("A schedule needs two or more weights, none of them negative")
    sources = derive(
        docs.select("source").distinct(), everyone="0", unnamed="source IS NULL"
    )
    ranked = running_total(sources, "everyone", ["unnamed", "source"], "1")
    arrays = (
        f"array({', '.join(literal(float(w)) for w in weights)})"
        for weights in schedules
    )
    return project(
        ranked,
        "source",
        schedule=f"array({', '.join(arrays)})[int(before % {len(schedules)})]",
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each document is sampled and its positions in the training order.

    ``schedules`` has one ``schedule`` per ``source``; sources without one are not sampled. A total
    of ``budget`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources.

    Returns one row per input row, with ``doc_id``, ``source``, ``size`` (word count),
    ``source_size``, the source's ``target``, ``taken`` (words sampled from the row), training
    ``positions`` from 0 to 1, and the join key ``document`` for :func:`apply_mix`. Documents are
    never split, so a source can miss its target by up to half a document.

    Null sources and IDs are treated as regular values. Null or blank texts have size 0 and are not
    sampled. Duplicate rows all count and are sampled together as if they were one long document.
    Empty input produces an empty plan.
    """
    word_counts = project(
        docs,
        document=_DOCUMENT,
        origin=_SOURCE,
        size=f"bigint(coalesce(regexp_count(text, {_WORD}), 0))",
    )
    sizes = materialize(
        aggregate_by(word_counts, ["document", "origin", "size"], repeats="count(*)")
    )
    source_targets = _compute_source_targets(sizes, schedules, budget, max_epochs)
    with_sort_key = derive(sizes, lot=f"xxhash64({seed}, document)")
    with_offsets = running_total(
        with_sort_key, "origin", ["lot", "document"], "size * repeats"
    )

    midpoints = f"""transform(
        sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + before + size * repeats / 2
    )"""
    sampled = f"filter({midpoints}, middle -> size > 0 AND middle < target)"
    positions = f"transform({sampled}, middle -> {_invert_schedule_area('middle / target * weight')})"
    with_positions = derive(
        lookup_join(with_offsets, source_targets, "origin"), positions=positions
    )
    return project(
        _repeat_rows(with_positions),
        "document.doc_id",
        "document.source",
        "size",
        "source_size",
        "target",
        taken="size * size(positions)",
        positions="positions",
        document="document",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one full document row per planned position, range-sorted into training order."""
    sampled = plan.filter("taken > 0").select("document", "positions").distinct()
    joined = lookup_join(pack_record(docs, document=_DOCUMENT), sampled, "document")
    exploded = project(joined, "record", "document", position="explode(positions)")
    return unpack_record(exploded.orderBy("position", "document"))


def _repeat_rows(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Replicate each row ``repeats`` times, exploding in chunks to bound the array size."""
    chunks = derive(df, done=f"explode(sequence(0, repeats - 1, {chunk_size}))")
    return derive(
        chunks, repeat=f"explode(sequence(1, least(repeats - done, {chunk_size})))"
    )


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, cumulative schedule ``areas``, ``weight`` and ``target``."""
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch"
        )
    valid_schedules = project(schedules, "schedule", origin=_SOURCE).filter(
        "size(schedule) > 1"
    )
    sources = aggregate_by(sizes, ["origin"], source_size="sum(size * repeats)").join(
        aggregate_by(valid_schedules, ["origin"], schedule="max(schedule)"),
        "origin",
        "left",
    )
    trapezoid = "(schedule[knot - 1] + schedule[knot]) / 2 / (size(schedule) - 1)"
    integrated = derive(
        sources,
        cap=f"double({max_epochs} * source_size)",
        areas=f"""aggregate(
            sequence(1, size(schedule) - 1),
            array(0D),
            (sums, knot) -> array_append(sums, sums[knot - 1] + {trapezoid})
        )""",
    )
    sources = materialize(derive(integrated, weight="coalesce(array_max(areas), 0D)"))

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        below_cap = f"weight > 0 AND weight * {literal(words_per_weight)} < cap"
        totals = aggregate_by(
            sources,
            [],
            words="sum(source_size)",
            capped=f"sum(IF(weight > 0 AND NOT ({below_cap}), cap, 0))",
            open_weight=f"sum(IF({below_cap}, CAST(weight AS DECIMAL(28, 15)), 0))",
            open=f"count_if({below_cap})",
        ).first()
        if totals.open in (0, prev_uncapped_count):
            return derive(
                sources, target=f"least(cap, weight * {literal(words_per_weight)})"
            )
        words_per_weight = max(
            words_per_weight,
            (budget * totals.words - totals.capped) / float(totals.open_weight),
        )
        prev_uncapped_count = totals.open


def _invert_schedule_area(target_area: str) -> str:
    """Return SQL for the position where the area under ``schedule`` reaches ``target_area``.

    The position is the root of a quadratic within the matching linear segment.
    """
    start = "schedule[piece]"
    end = "schedule[piece + 1]"
    remainder = "(demand - areas[piece]) * (size(schedule) - 1)"
    weight_at_root = (
        f"sqrt(greatest({start} * {start} + 2 * ({end} - {start}) * {remainder}, 0))"
    )
    position = f"(piece + 2 * {remainder} / ({start} + {weight_at_root})) / (size(schedule) - 1)"
    segment_index = "size(filter(areas, area -> area < demand)) - 1"
    return let("demand", target_area, let("piece", segment_index, position))
