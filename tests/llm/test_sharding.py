import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronlens.llm import jobs
from patronlens.llm.sharding import (
    STORED_ORDER,
    assign_shards,
    shard_id_expr,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, with_conflicting_columns


def assert_gapless(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_rows(spark):
    layouts = [(1, 2, 5), (1, 2, 5, 2), (1, 0, 5)]
    rows = (
        spark.range(40_000)
        .selectExpr(*(shard_id_expr("id", layout) for layout in layouts))
        .collect()
    )
    for column, weights in enumerate(layouts):
        counts = Counter(row[column] for row in rows)
        for shard, weight in enumerate(weights):
            assert counts[shard] / len(rows) == pytest.approx(
                weight / sum(weights), abs=0.01
            )
    assert all(
        after_add in (shard, 3) and shard in (after_remove, 1)
        for shard, after_add, after_remove in rows
    )


def test_slots_are_gapless_across_tasks_for_hot_and_null_keys(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        *[(5, "hot")] * 150,
        (None, "a"),
        (None, "b"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    sharded_rows = assign_shards(docs_df, [1, 1, 1]).collect()
    assert_gapless(sharded_rows)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {row[0] for row in rows}
    )
    assert {(row.record, row.task) for row in sharded_rows} == {("mine", "mine")}


def test_written_shards_preserve_stored_order(spark, tmp_path):
    spark.range(0, 3000, 1, 12).toDF("doc_id").write.parquet(str(tmp_path / "sorted"))
    docs_df = spark.read.parquet(str(tmp_path / "sorted"))
    write_shards(
        assign_shards(docs_df, [1] * 4, order=STORED_ORDER), str(tmp_path / "shards")
    )
    rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert len(rows) == 3000
    assert rows == sorted(rows, key=lambda row: (row.shard, row.doc_id))


def test_stored_order_handles_part_numbers_over_five_digits(spark, tmp_path):
    part_numbers = [2, 20_000, 99_999, 100_000, 1_000_000]
    for part_number in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [part_number]}),
            tmp_path / f"part-{part_number:05d}.parquet",
        )
    sharded_df = assign_shards(
        spark.read.parquet(str(tmp_path)), [1], order=STORED_ORDER
    )
    assert [row.doc_id for row in sharded_df.orderBy("slot").collect()] == part_numbers


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, []), [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_id_expr("doc_id", weights)


def test_job_returns_shard_metadata_for_every_document(
    spark, sample_corpus, sample_texts
):
    rows = jobs.document_shards(spark, sample_corpus).collect()
    assert_gapless(rows)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
