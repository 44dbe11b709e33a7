"""Base class for starting, resuming and reading streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronlens.models.staging import clean_rows
from patronlens.session import STREAM_SETTINGS
from patronlens.sources.feeds import Feed
from patronlens.sources.readers import stream_raw
from patronlens.sources.store import Store
from patronlens.streaming.tables import LATEST_CHANGE_EXPR, BatchWithHistory, KeyedTable


class LiveTable(ABC):
    """A persisted table that is updated incrementally from the input directory.

    The checkpoint is stored alongside the table, so restarting with the same store resumes where
    the query stopped.
    """

    name: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    merged_row: ClassVar[str] = LATEST_CHANGE_EXPR

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch
        self.store = Store.at(spark, store_dir)
        self.own = Store(spark, f"{self.store.path}/LIVE/{self.name}")
        self.rows = KeyedTable(self.own.table("rows"), self.keys, self.merged_row)

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    def prepare(self, as_of: datetime) -> None:
        """Run any setup required before the first micro-batch. No-op by default."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Implementations must be idempotent."""
        self.rows.upsert(batch_df)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``.

        Uses the RocksDB state store unless the session already configures a provider.
        """
        for name, value in STREAM_SETTINGS.items():
            if self.spark.conf.get(name, None) is None:
                self.spark.conf.set(name, value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.own.path}/progress")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def read(self) -> DataFrame:
        return self.rows.read()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        self.start().awaitTermination()
        return self.read()

    def record(self, batch_df: DataFrame, batch_id: int) -> BatchWithHistory:
        """Append a micro-batch to the history, for tables that recompute rows from past input."""
        return BatchWithHistory.record(self.own.table("arrivals"), batch_df, batch_id)

    def raw_stream(self, feed: Feed) -> DataFrame:
        return stream_raw(self.spark, self.data_dir, feed, self.files_per_batch)

    def clean_stream(self, feed: Feed, *columns: str) -> DataFrame:
        """Stream cleaned records that have a non-null key, without deduplicating versions."""
        cleaned_df = clean_rows(self.raw_stream(feed), feed, feed.key, *columns)
        return cleaned_df.filter(f"{feed.key} IS NOT NULL")
