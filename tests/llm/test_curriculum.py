from collections import Counter

import pytest

from patronlens.llm import jobs
from patronlens.llm.curriculum import apply_mix, plan_mix, assign_schedules_round_robin
from tests.llm.corpora import (
    SOURCED_DOCUMENT_SCHEMA,
    make_df,
    uses_python_worker,
    with_conflicting_columns,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def make_equal_length_documents(words_by_source: dict[str | None, int]) -> list[tuple]:
    sources = [
        source
        for source, num_words in words_by_source.items()
        for _ in range(num_words // 10)
    ]
    return [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs = make_df(
        spark,
        [(1, "", source) for source in ("é", "b", None, "B", "", "b")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    assignments = assign_schedules_round_robin(docs, [(3, 3), (1, 1), (2, 2)]).collect()
    weights = {row.source: row.schedule[0] for row in assignments}
    assert weights == {"": 3, "B": 1, "b": 2, "é": 3, None: 1}


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Splitting 2,100 words 3:1:2 would allocate 1,050 to a, which is capped at 200. The null source
    # would then get 1,267 but is capped at 800, leaving 1,100 for b.
    docs = make_df(
        spark,
        make_equal_length_documents({"a": 100, "b": 900, None: 400}),
        SOURCED_DOCUMENT_SCHEMA,
    )
    rows = jobs.build_mix_plan(docs).collect()
    targets = {"a": 200, "b": 1100, None: 800}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == target


def test_mix_follows_schedules_throughout_training(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_df(
        spark,
        make_equal_length_documents({"early": 8000, "late": 8000, "unused": 4000}),
        SOURCED_DOCUMENT_SCHEMA,
    )
    schedules = make_df(
        spark, [("early", [1.0, 0.0]), ("late", [0.0, 0.5, 1.0])], SCHEDULE_SCHEMA
    )
    plan = plan_mix(docs, schedules, budget=0.8)

    late_positions = sorted(
        row.positions[0] for row in plan.filter("source = 'late'").collect()
    )
    assert late_positions == pytest.approx(
        [((i + 0.5) / 800) ** 0.5 for i in range(800)]
    )
    source_order = [row.source for row in apply_mix(docs, plan).collect()]
    late_per_quarter = [
        source_order[start : start + 400].count("late")
        for start in range(0, len(source_order), 400)
    ]
    assert late_per_quarter == pytest.approx([50, 150, 250, 350], abs=1)


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = "word\n" * 200_000
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, long_text, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (4, "", "silent")], SOURCED_DOCUMENT_SCHEMA)
    )
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, [(0, 0, 1)]), budget=5, max_epochs=2
    )
    allocations = Counter((row.doc_id, row.size, row.taken) for row in plan.collect())
    assert allocations == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 2, 4): 2,
        (4, 0, 0): 1,
        (None, 2e5, 4e5): 1,
    }
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {3: 4, None: 2}


def test_empty_input_returns_empty_plan(spark):
    assert (
        jobs.build_mix_plan(make_df(spark, [], SOURCED_DOCUMENT_SCHEMA)).collect() == []
    )


def test_job_meets_targets_regardless_of_partitioning(spark, configure, sample_corpus):
    result = jobs.source_mix(spark, sample_corpus)
    rows = result.collect()
    assert not uses_python_worker(result)
    rows_by_source = {}
    for row in rows:
        rows_by_source.setdefault((row.source_size, row.target), []).append(row)
    assert sum(target for _, target in rows_by_source) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    for (source_size, target), source_rows in rows_by_source.items():
        assert (
            source_size == sum(row.size for row in source_rows)
            and target <= 2 * source_size
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert jobs.source_mix(spark, sample_corpus).collect() == rows
