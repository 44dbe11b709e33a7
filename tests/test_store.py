from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from patronlens.operators.frames import create_literal_df
from patronlens.sources.folders import (
    materialize,
    write_text_atomically,
    get_checkpoint_dir,
)
from patronlens.sources.store import ExportTable, Table, schema_name
from patronlens.streaming import tables


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_and_append(spark, store_dir):
    table = Table(spark, store_dir)
    assert table.read_if_written() is None
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append_once(spark.range(1), "first")
    table.append_once(spark.range(5), "first")
    assert collect_ids(Table(spark, store_dir).read()) == [0, 10, 11]
    assert [write.number for write in table.replaced_writes()] == [1]


def test_export_overwrites_only_specified_date_partitions(spark, store_dir):
    day1, day2, day3 = (date(2025, 7, day) for day in (1, 2, 3))
    export = ExportTable(spark, store_dir, "day")
    schema = "id int, day date"
    initial_df = create_literal_df(spark, schema, [(1, day1), (2, day2), (3, day3)])
    export.replace_days(initial_df, [day1, day2, day3])
    rerun_df = create_literal_df(spark, schema, [(4, day1), (5, day2)])
    assert export.replace_days(rerun_df, [day2, day3]).collect() == [(5, day2)]
    assert collect_ids(spark.read.parquet(store_dir)) == [1, 5]


def test_read_ignores_incomplete_writes(spark, store_dir):
    table = Table(spark, store_dir)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id")
        )
    incomplete_dir = Path(store_dir, "00000009-00000000-table")
    incomplete_dir.mkdir()
    # Simulate a truncated Parquet file left by a killed job.
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_ids(table.read()) == [0, 1]
    table.replace(spark.range(1))
    assert collect_ids(table.read()) == [0]


def test_keyed_table_keeps_latest_change_across_compactions(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER_WRITES", 3)
    table = tables.KeyedTable(Table(spark, store_dir), ["id"])
    expected = {}
    batches = [
        {1: "a", 2: "b"},
        {1: None},
        {3: "c"},
        {1: "back", 2: None},
        {3: "d"},
        {3: None},
    ]
    for changes in batches:
        table.upsert(
            create_literal_df(spark, "id int, value string", changes.items()),
            "value IS NULL",
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert dict(table.read().collect()) == expected
        assert len(table.table.current_writes()) < 3
    assert [write.since for write in table.table.writes("folded")] == [1, 5, 1]


def test_atomic_text_write_replaces_file_and_leaves_no_temp_file(spark, tmp_path):
    for text in ("the longer first text", "é"):
        write_text_atomically(spark, str(tmp_path / "note.txt"), text)
    assert [path.read_text("utf-8") for path in tmp_path.glob("note*")] == ["é"]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert collect_ids(df) == [0, 1, 2]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_schemas_are_prefixed_outside_production():
    assert schema_name(" mart", "prod") == "MART"
    assert schema_name("mart", "ci") == "ci_MART"
    assert schema_name(None, "ci") == "ci"


def test_only_large_monthly_partitions_are_split_into_multiple_files(
    spark, configure, store_dir
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    month_expr = "IF(id % 1000 = 0, 1, 2)"
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", f"make_timestamp_ntz(2025, {month_expr}, 1, 0, 0, 0) AS at"
    )
    stored_df = Table(spark, store_dir, time_column="at").replace(df)
    partition_dirs = [path.split("/")[-2] for path in stored_df.inputFiles()]
    assert (
        partition_dirs.count("part=202501") == 1
        and partition_dirs.count("part=202502") > 1
    )
    assert stored_df.count() == 100_000
