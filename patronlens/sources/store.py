"""Output tables backed by plain Parquet.

Every write goes to a staging directory and, once complete, is committed by renaming it to a
numbered directory. As a result, an interrupted job leaves the table unchanged for batch and
streaming readers, a job can read the table it is replacing, and no files are ever overwritten or
deleted. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens.functions.expressions import literal
from patronlens.operators.frames import derive, union_all
from patronlens.session import with_settings
from patronlens.sources.folders import new_scratch_path, glob_paths, rename

PRODUCTION = "prod"

# Tables consist mostly of IDs and hashes, which Snappy compresses poorly.
COMPRESSION = "zstd"

Layout = Literal["gathered", "sorted", "unsorted"]

# Beyond this many month partitions, a task falls back to sorting. Each open file buffers a page.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}
_SMALL_PAGE_OPTIONS = {"parquet.page.size": str(128 * 1024)}
_WRITE_OPTIONS = {
    "compression": COMPRESSION,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_log = logging.getLogger(__name__)


class TableCommit(NamedTuple):
    """A committed write, stored in the directory ``<number>-<since>-<label>``.

    It supersedes all earlier commits numbered ``since`` or higher. ``since`` is 0 for a full
    replacement and the commit's own number for an append.
    """

    number: int
    since: int
    label: str
    folder: str

    @classmethod
    def at(cls, commit_dir: str) -> TableCommit:
        number, since, label = commit_dir.rsplit("/", 1)[1].split("-", 2)
        return cls(int(number), int(since), label, commit_dir)


class Table:
    """A Parquet table that supports replace and append writes.

    A commit can carry a label, such as a run time or batch ID, which lets a restarted job detect
    completed work. A table with a ``time_column`` is partitioned by month. The ``gathered`` layout
    shuffles rows into a small number of files, each sorted by time. The other layouts skip the
    shuffle, so each task writes one file per month: ``sorted`` orders it by time, while
    ``unsorted`` also skips the sort to avoid spilling.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        time_column: str | None = None,
        layout: Layout = "gathered",
    ) -> None:
        self.spark = spark
        self.path = path
        self.time_column = time_column
        self.layout = layout
        self._schema: StructType | str | None = schema

    def writes(self, label: str = "*") -> list[TableCommit]:
        """List completed commits, oldest first, optionally filtered by label."""
        markers = glob_paths(self.spark, f"{self.path}/[0-9]*-*-{label}/_SUCCESS")
        return [TableCommit.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def current_writes(self) -> list[TableCommit]:
        """List the commits in the table's current snapshot."""
        snapshot: list[TableCommit] = []
        for commit in self.writes():
            snapshot = [
                *(prior for prior in snapshot if prior.number < commit.since),
                commit,
            ]
        return snapshot

    def replaced_writes(self) -> list[TableCommit]:
        """List superseded commits, which can be expired once no running job reads them."""
        return sorted(set(self.writes()) - set(self.current_writes()))

    def next_number(self) -> int:
        """Return the next unused commit number."""
        commit_dirs = glob_paths(self.spark, f"{self.path}/[0-9]*")
        return TableCommit.at(commit_dirs[-1]).number + 1 if commit_dirs else 1

    def read(self) -> DataFrame:
        df = self.read_if_written()
        if df is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return df

    def read_if_written(self) -> DataFrame | None:
        return self.read_writes(self.current_writes())

    def read_labelled(self, label: str) -> DataFrame | None:
        """Read the latest commit with this label, or return None if there is none."""
        return self.read_writes(self.writes(label)[-1:])

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows at or after ``start_time``, pruning the partitions of earlier months."""
        df = union_all(
            self.spark.read.parquet(commit.folder) for commit in self.current_writes()
        )
        predicate = (
            f"part >= {start_time:%Y%m} AND {self.time_column} >= {literal(start_time)}"
        )
        return df.filter(predicate).drop("part")

    def read_writes(self, commits: Sequence[TableCommit]) -> DataFrame | None:
        return (
            self._read_folders(*(commit.folder for commit in commits))
            if commits
            else None
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "table",
        since: int = 0,
        approve: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table, or its commits from ``since`` onward, and return the written rows.

        ``approve`` validates the staged rows before commit. If it raises, the table is unchanged.
        """
        staging_dir = self._draft(df)
        if approve:
            approve(self._read_folders(staging_dir))
        return self._commit(staging_dir, self.next_number(), since, label)

    def append(
        self, df: DataFrame, label: str = "rows", partition_by: str = ""
    ) -> DataFrame:
        """Append ``df``, optionally partitioned by an expression, and return the written rows."""
        number = self.next_number()
        return self._commit(self._draft(df, partition_by), number, number, label)

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` idempotently, keyed on ``label``, and return that commit's rows."""
        existing_df = self.read_labelled(label)
        return self.append(df, label) if existing_df is None else existing_df

    def _read_folders(self, *paths: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _draft(self, df: DataFrame, partition_by: str = "") -> str:
        staging_dir = f"{self.path}/draft-{uuid.uuid4().hex}"
        if time_column := self.time_column:
            self._write_months(df, time_column, staging_dir)
        elif partition_by:
            partitioned_df = derive(df, part=partition_by)
            partitioned_df.write.options(**_WRITE_OPTIONS).parquet(
                staging_dir, partitionBy="part"
            )
        else:
            df.write.options(**_WRITE_OPTIONS).parquet(staging_dir)
        if time_column and not glob_paths(self.spark, f"{staging_dir}/part=*"):
            # An empty DataFrame writes no partitions, but readers need a file to infer the schema.
            df.limit(0).write.parquet(f"{staging_dir}/part=0")
        self._schema = df.schema
        return staging_dir

    def _write_months(self, df: DataFrame, time_column: str, staging_dir: str) -> None:
        monthly_df = derive(
            df, part=f"coalesce(year({time_column}) * 100 + month({time_column}), 0)"
        )
        if self.layout == "unsorted":
            with with_settings(
                monthly_df, _CONCURRENT_WRITER_SETTINGS
            ) as configured_df:
                writer = configured_df.write.options(
                    **_WRITE_OPTIONS, **_SMALL_PAGE_OPTIONS
                )
                writer.parquet(staging_dir, partitionBy="part")
            return
        if self.layout == "gathered":
            # Rebalancing also splits oversized month partitions.
            monthly_df = monthly_df.hint("rebalance", "part")
        writer = monthly_df.sortWithinPartitions("part", time_column).write.options(
            **_WRITE_OPTIONS
        )
        writer.parquet(staging_dir, partitionBy="part")

    def _commit(
        self, staging_dir: str, number: int, since: int, label: str
    ) -> DataFrame:
        commit_dir = f"{self.path}/{number:08d}-{since:08d}-{label}"
        rename(self.spark, staging_dir, commit_dir)
        return self._read_folders(commit_dir)


@dataclass(frozen=True)
class ExportTable:
    """A plain Parquet table for external consumers, with one ``<column>=<date>`` partition per day.

    Staged data and partitions replaced by reruns are kept alongside it in ``<path>_versions``.
    """

    spark: SparkSession
    path: str
    column: str

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> DataFrame:
        """Overwrite the partitions for ``days`` from ``df`` and return the written rows."""
        version_dir = f"{self.path}_versions/{uuid.uuid4().hex}"
        df.write.partitionBy(self.column).parquet(f"{version_dir}/draft")
        partitions = {f"{self.column}={day}" for day in days}
        existing, staged = (
            self._days_in(path) & partitions
            for path in (self.path, f"{version_dir}/draft")
        )
        for name in sorted(existing | staged):
            if name in existing:
                rename(
                    self.spark, f"{self.path}/{name}", f"{version_dir}/replaced/{name}"
                )
            if name in staged:
                rename(self.spark, f"{version_dir}/draft/{name}", f"{self.path}/{name}")
        if not staged:
            return df.limit(0)
        reader = self.spark.read.schema(df.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in staged)).select(
            df.columns
        )

    def _days_in(self, base_dir: str) -> set[str]:
        return {
            path.rsplit("/", 1)[1] for path in glob_paths(self.spark, f"{base_dir}/*=*")
        }


@dataclass(frozen=True)
class Store:
    """A directory of output tables."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Store:
        """Open the store at ``path``, or a new one in the session's shared scratch directory."""
        if not path:
            path = new_scratch_path(spark, "store")
            _log.info("No store was named; writing to %s", path)
        return cls(spark, path.rstrip("/"))

    def table(
        self,
        name: str,
        schema: str | None = None,
        time_column: str | None = None,
        layout: Layout = "gathered",
    ) -> Table:
        """Return the named table. If ``schema`` is omitted, it is inferred from the files."""
        return Table(self.spark, f"{self.path}/{name}", schema, time_column, layout)

    def export(
        self, name: str, date_column: str, environment: str = PRODUCTION
    ) -> ExportTable:
        """Return a date-partitioned export. Like schemas, it is prefixed outside production."""
        prefix = "" if environment == PRODUCTION else f"{environment}_"
        return ExportTable(self.spark, f"{self.path}/{prefix}{name}", date_column)

    def schema(self, layer: str | None, environment: str) -> Store:
        """Return a store scoped to the given layer and environment."""
        return Store(self.spark, f"{self.path}/{schema_name(layer, environment)}")


def schema_name(layer: str | None, environment: str) -> str:
    """Return a schema name unique to the environment: ``MART`` in prod, ``ci_MART`` in ``ci``."""
    if layer is None:
        return environment
    name = layer.strip().upper()
    return name if environment == PRODUCTION else f"{environment}_{name}"
