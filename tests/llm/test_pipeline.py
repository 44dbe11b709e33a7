from collections import Counter

import pytest

import corpus_pipeline
from patronlens.llm import jobs
from patronlens.sources.folders import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SOURCED_DOCUMENT_SCHEMA,
    brute_force_benchmark_hits,
    make_df,
    brute_force_clusters,
    with_conflicting_columns,
)


def staged(spark, docs, corpus_dir: str) -> dict:
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, corpus_dir))
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, sample_corpus, sample_texts
):
    docs = jobs.read_table(spark, sample_corpus, "documents")
    *intermediates, sharded = staged(spark, docs, sample_corpus).values()
    assert all(df.dtypes == docs.dtypes for df in intermediates)
    non_toxic, deduplicated, decontaminated = (
        {r.doc_id: r.text for r in df.collect()} for df in intermediates[:3]
    )

    scores = jobs.toxicity_scores(spark, sample_corpus).collect()
    assert set(non_toxic) == {row.doc_id for row in scores if not row.predicted}
    assert set(deduplicated) == set(brute_force_clusters(non_toxic, 5, 80).values())
    hits = brute_force_benchmark_hits(
        deduplicated, jobs.read_table(spark, sample_corpus, "benchmark").collect()
    )
    assert set(decontaminated) == {
        doc_id
        for doc_id, (num_words, positions, _) in hits.items()
        if 20 * len(positions) < max(num_words, 1)
    }
    assert len(sample_texts) > len(non_toxic) > len(deduplicated) > len(decontaminated)

    plan = jobs.build_mix_plan(intermediates[2]).collect()
    training_order = [
        doc_id
        for _, doc_id in sorted(
            (position, r.doc_id) for r in plan for position in r.positions
        )
    ]
    rows = sharded.orderBy("shard", "slot").collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert [row.doc_id for row in rows] == sorted(
        training_order, key=shard_by_doc_id.get
    )
    assert all(row.text == decontaminated[row.doc_id] for row in rows)
    total_words = sum(row.size for row in plan)
    assert sum(len(row.text.split()) for row in rows) == pytest.approx(
        1.5 * total_words, rel=0.02
    )

    corpus_pipeline.main([sample_corpus, str(tmp_path / "shards")])
    written = spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    assert written.orderBy("shard", "slot").collect() == rows


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, sample_corpus):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, *rows, (None, "no id", "a")], SOURCED_DOCUMENT_SCHEMA)
    )
    *intermediates, sharded = staged(spark, docs, sample_corpus).values()
    assert all(df.columns == docs.columns for df in intermediates)
    doc_counts = Counter(row.doc_id for row in sharded.collect())
    assert set(doc_counts) == {3, 4, 5, 6, None} and max(doc_counts.values()) <= 2


def test_empty_input_returns_no_shards(spark, sample_corpus):
    assert (
        staged(spark, make_df(spark, [], SOURCED_DOCUMENT_SCHEMA), sample_corpus)[
            "sharding"
        ].collect()
        == []
    )
