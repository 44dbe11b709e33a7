"""Streaming ingestion of payment files, and the current payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlens.functions.dates import truncate_to_hour
from patronlens.functions.expressions import literal
from patronlens.functions.numbers import money_sum
from patronlens.models.rules import has_status
from patronlens.models.staging import (
    cleaning_exprs,
    extract_versions,
    select_latest_versions,
)
from patronlens.operators.frames import project, aggregate_by
from patronlens.plans.loading import load_new_files
from patronlens.sources.feeds import TRANSACTIONS
from patronlens.sources.readers import stream_landing
from patronlens.streaming.base import LiveTable


class PaymentFileLoads(LiveTable):
    """Loads each payment file into the store's raw table exactly once and tracks hourly totals.

    Files that a batch job has already loaded into the same store are counted but not reloaded.
    Totals are stored per batch ID, so a replayed batch overwrites its rows without double counting.
    """

    name = "payment_file_loads"
    keys = ("arrival_hour", "batch_id")

    def changes(self) -> DataFrame:
        files_df = stream_landing(self.spark, self.data_dir, self.files_per_batch)
        return files_df.filter(f"feed = {literal(TRANSACTIONS.name)}")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        report_df = load_new_files(self.store, batch_df, TRANSACTIONS.file_format)
        files_df = project(
            batch_df,
            "file_path",
            arrival_hour=truncate_to_hour("arrived_at"),
            files="1",
        )
        self.rows.upsert(
            _aggregate_by_hour(
                files_df.join(report_df, "file_path"), batch_id=f"{batch_id}L"
            )
        )

    def read(self) -> DataFrame:
        return _aggregate_by_hour(self.rows.read())


def _aggregate_by_hour(metrics_df: DataFrame, **extra_exprs: str) -> DataFrame:
    count_cols = ("files", "rows_loaded", "rows_rejected")
    count_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_cols}
    return aggregate_by(
        metrics_df,
        ["arrival_hour"],
        **count_exprs,
        amount_loaded=money_sum("amount_loaded"),
        **extra_exprs,
    )


class CurrentPayments(LiveTable):
    """Staged payments, upserted as their statuses change.

    Streaming state holds the latest version of each payment, so late-arriving older versions have
    no effect. A payment is deleted if its latest version has no customer.
    """

    name = "current_payments"
    keys = ("transaction_id",)

    def changes(self) -> DataFrame:
        columns = "customer_id order_id transaction_date amount payment_status device_id".split()
        latest_df = select_latest_versions(
            extract_versions(self.raw_stream(TRANSACTIONS), TRANSACTIONS, columns)
        )
        return project(
            project(
                latest_df, **cleaning_exprs(TRANSACTIONS, [*columns, "_loaded_at"])
            ),
            *self.keys,
            *columns,
            is_failed=has_status("failed"),
            is_chargeback=has_status("chargeback"),
            _loaded_at="_loaded_at",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.upsert(batch_df, deleted="customer_id IS NULL")
