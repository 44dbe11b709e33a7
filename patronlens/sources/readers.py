"""Readers for the input directory, which holds one Parquet file or directory per table.

A store with ingested files can also be used as the input directory. If a table has both plain
Parquet data and store commits, the two are unioned. Schemas are always declared, never inferred.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.expressions import literal
from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.sources.feeds import FEEDS, Feed
from patronlens.sources.folders import glob_paths, materialize
from patronlens.sources.store import Table

LANDING_TABLE = "landing_files"
LANDING_SCHEMA = "file_path string, feed string, arrived_at timestamp_ntz, body string"
SEGMENT_TABLE = "segment_thresholds"
SEGMENT_SCHEMA = (
    "segment_id bigint, segment_name string, cluster_id bigint, value_score_min int, "
    "value_score_max int, churn_risk_max int, description string, recommended_action string, "
    "activation_channels string"
)

_log = logging.getLogger(__name__)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    ingested_df = Table(spark, f"{data_dir}/{table}", schema).read_if_written()
    parquet_path = f"{data_dir}/{table}.parquet"
    if ingested_df is None:
        return spark.read.schema(schema).parquet(parquet_path)
    if glob_paths(spark, parquet_path):
        return spark.read.schema(schema).parquet(parquet_path).unionByName(ingested_df)
    return ingested_df


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{{{table}.parquet,{table}/[0-9]*}}")


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table without any cleaning."""
    return _read_table(spark, data_dir, feed.table, feed.schema)


def stream_raw(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's raw table as a stream."""
    return _stream_table(spark, data_dir, feed.table, feed.schema, files_per_batch)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table: one row per file, with its text in ``body`` and ``first_line`` 0."""
    return derive(
        _read_table(spark, data_dir, LANDING_TABLE, LANDING_SCHEMA), first_line="0L"
    )


def stream_landing(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landing table as a stream."""
    files_df = _stream_table(
        spark, data_dir, LANDING_TABLE, LANDING_SCHEMA, files_per_batch
    )
    return derive(files_df, first_line="0L")


def read_landing_folders(
    spark: SparkSession, landing_dir: str, loaded_df: DataFrame | None = None
) -> DataFrame:
    """Read the files under ``landing_dir/<feed>/`` into the schema of :func:`read_landing`.

    A CSV file of any size is split across tasks and yields one row per line. A JSON file is a
    single array that must be validated as a whole, so it yields one row. Files whose ``file_path``
    is in ``loaded_df`` are skipped. Zero-byte files may still be uploading, so they are logged and
    left for a later run.
    """
    dir_names = {
        path.rsplit("/", 1)[1] for path in glob_paths(spark, f"{landing_dir}/*")
    }
    feeds = [feed for feed in FEEDS if feed.name in dir_names]
    if not feeds:
        raise FileNotFoundError(
            f"{landing_dir} has no folder that is named after a feed"
        )
    raw_df = union_all(
        _read_feed_lines(spark, f"{landing_dir}/{feed.name}", feed) for feed in feeds
    )
    lines_df = materialize(
        raw_df
        if loaded_df is None
        else raw_df.join(loaded_df, "file_path", "left_anti")
    )
    _log_empty_files(
        raw_df.inputFiles(),
        lines_df if loaded_df is None else union_all([lines_df, loaded_df]),
    )

    # Tasks number lines within a block, so offset them by the line count of the preceding blocks.
    blocks_df = aggregate_by(
        lines_df, ["file_path", "block"], lines="count(*)", first="min(counter)"
    )
    offset_expr = (
        "sum(lines) OVER (PARTITION BY file_path ORDER BY block) - lines - first"
    )
    joined_df = lines_df.join(
        derive(blocks_df, shift=offset_expr), ["file_path", "block"]
    )
    return project(
        joined_df,
        "file_path",
        "feed",
        "arrived_at",
        "body",
        first_line="counter + shift",
    )


def _log_empty_files(paths: list[str], read_files_df: DataFrame) -> None:
    """Log a warning if any of the listed files have never produced a row."""
    listing_df = read_files_df.sparkSession.createDataFrame(
        [(path,) for path in paths], "file_path string"
    )
    # Normalize URIs: a listing returns file:///a where a scan may return file:/a.
    path_expr = "replace(file_path, ':///', ':/')"
    unread_df = project(listing_df, path=path_expr).subtract(
        project(read_files_df, path=path_expr).distinct()
    )
    summary = aggregate_by(unread_df, [], files="count(*)", path="min(path)").first()
    if summary.files:
        _log.warning(
            "Empty files are waiting for content: %d, such as %s",
            summary.files,
            summary.path,
        )


def _read_feed_lines(spark: SparkSession, feed_dir: str, feed: Feed) -> DataFrame:
    is_json = feed.file_format == "json"
    modified_at_expr = "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)"
    return project(
        spark.read.text(
            feed_dir, wholetext=is_json, lineSep="\n", recursiveFileLookup=True
        ),
        file_path="_metadata.file_path",
        feed=literal(feed.name),
        arrived_at=f"convert_timezone('UTC', {modified_at_expr})",
        body=r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
        block="_metadata.file_block_start",
        counter="monotonically_increasing_id()",
    )


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained marketing segments and their score thresholds."""
    return _read_table(spark, data_dir, SEGMENT_TABLE, SEGMENT_SCHEMA)


def read_segments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the marketing segments from a CSV file with a header, failing on malformed lines."""
    return spark.read.csv(path, schema=SEGMENT_SCHEMA, header=True, mode="FAILFAST")
