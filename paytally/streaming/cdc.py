"""Streaming upserts of change logs into current-state tables.

Plain Parquet has no MERGE, so a store keeps three kinds of folders:

* ``changes/epoch=N`` -- the last change of each row id in micro-batch N.  A
  batch writes this folder only and reads nothing of what is stored.
* ``state/N`` -- the last change of each row id up to batch N, delete markers
  included, so a change that arrives late is ordered correctly.
* ``current/N`` -- the published rows that follow from ``state/N``.

Readers merge the latest ``current`` with the change sets after it and look up
the state of the changed keys only.  Once those change sets reach a set share
of the state, they are folded into a new state.  A row is thus rewritten a few
times in all, however many batches there are and however large the table is.

A folder counts once Spark has marked its write as complete.  A batch that is
repeated after a stop writes the same folder again, and a stop while folding
leaves the former state in use.  Folders that were folded in stay, since jobs
may still read them; remove old ones by the retention rules of the storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from paytally.operators.cdc import cdc_current_state
from paytally.operators.validate import split_valid, type_internal_log
from paytally.plans.ingest import CHANGE_TIEBREAK, PAYMENT_COLUMNS, reduce_internal
from paytally.plans.merchants import DIMENSION_COLUMNS, REGISTER_TIEBREAK, merchant_dimension, type_merchant_log
from paytally.schemas import MERCHANT_LOG, TXN_LOG
from paytally.sources.sinks import file_system

FOLD_SHARE = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """How raw change rows become the rows of one published table.

    ``typed`` types and validates raw rows of schema ``raw``; ``reduce`` turns
    the last change of each ``id`` into published ``columns``, one row per ``key``.
    """

    raw: StructType
    typed: Callable[[DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame]
    key: str
    columns: Sequence[str]
    tiebreak: Sequence[str]

    def last_changes(self, changes: DataFrame) -> DataFrame:
        return cdc_current_state(changes, ["id"], tiebreak=self.tiebreak, keep_deletes=True)


def _typed_payments(log: DataFrame) -> DataFrame:
    valid, _ = split_valid(type_internal_log(log))
    return valid.select(*[c for c in PAYMENT_COLUMNS if c != "replay_count"], "Op", "_ts")


PAYMENTS = UpsertTable(
    StructType([*TXN_LOG.fields, StructField("batch", IntegerType())]),
    _typed_payments,
    reduce_internal,
    "transaction_id",
    PAYMENT_COLUMNS,
    CHANGE_TIEBREAK,
)
MERCHANTS = UpsertTable(MERCHANT_LOG, type_merchant_log, merchant_dimension, "merchant_id", DIMENSION_COLUMNS, REGISTER_TIEBREAK)


class UpsertStore:
    """The folders of one published table below ``root``; one stream may write, any number of jobs may read."""

    def __init__(self, spark: SparkSession, root: str, fold_share: float = FOLD_SHARE):
        self.spark, self.root, self.fold_share = spark, root.rstrip("/"), fold_share

    def _complete(self, pattern: str) -> list[int]:
        """Batch numbers of the complete folders that match, ascending."""
        fs, files = file_system(self.spark, f"{self.root}/{pattern}/_SUCCESS")
        return sorted(int(f.getPath().getParent().getName().split("=")[-1]) for f in fs.globStatus(files) or [])

    def _bytes(self, folders: list[str]) -> int:
        return sum(fs.getContentSummary(path).getLength() for fs, path in (file_system(self.spark, f) for f in folders))

    def folded(self) -> int | None:
        """The last batch that the latest state includes."""
        return max(self._complete("current/*"), default=None)

    def pending(self) -> list[str]:
        """Folders of the change sets that the latest state doesn't include."""
        folded = self.folded()
        return [f"{self.root}/changes/epoch={n}" for n in self._complete("changes/epoch=*") if folded is None or n > folded]

    def upsert(self, table: UpsertTable, batch: DataFrame, epoch: int) -> None:
        """Store the changes of a micro-batch, and fold change sets into the state when they have grown."""
        table.last_changes(table.typed(batch)).write.mode("overwrite").parquet(f"{self.root}/changes/epoch={epoch}")
        folded, pending = self.folded(), self.pending()
        if pending and (folded is None or self._bytes(pending) >= self.fold_share * self._bytes([f"{self.root}/state/{folded}"])):
            self._fold(table, folded, pending, epoch)

    def _fold(self, table: UpsertTable, folded: int | None, pending: list[str], epoch: int) -> None:
        stored = pending if folded is None else [f"{self.root}/state/{folded}", *pending]
        state = f"{self.root}/state/{epoch}"
        table.last_changes(self.spark.read.parquet(*stored)).write.mode("overwrite").parquet(state)
        rows = table.reduce(self.spark.read.parquet(state)).select(*table.columns)
        rows.write.mode("overwrite").parquet(f"{self.root}/current/{epoch}")

    def read(self, table: UpsertTable) -> DataFrame:
        """The published rows as of the last stored batch; no rows before the first one."""
        folded, pending = self.folded(), self.pending()
        if folded is None:
            changes = self.spark.read.parquet(*pending) if pending else table.typed(self.spark.createDataFrame([], table.raw))
            return table.reduce(changes).select(*table.columns)
        current = self.spark.read.parquet(f"{self.root}/current/{folded}")
        if not pending:
            return current
        changes = self.spark.read.parquet(*pending)
        state = self.spark.read.parquet(f"{self.root}/state/{folded}")
        # A changed row id may have moved from one key to another: both keys are worked out anew.
        keys = changes.select(table.key).union(_matching(state, changes, "id", "left_semi").select(table.key)).distinct()
        fresh = table.reduce(_matching(state, keys, table.key, "left_semi").unionByName(changes))
        return _matching(current, keys, table.key, "left_anti").unionByName(fresh.select(*table.columns))


def _matching(rows: DataFrame, others: DataFrame, column: str, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) an equal value in ``others``; nulls are equal."""
    values = others.select(others[column].alias("_value"))
    return rows.join(values, rows[column].eqNullSafe(values["_value"]), how)


def _start(stream: DataFrame, table: UpsertTable, store: UpsertStore, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: store.upsert(table, batch, epoch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_cdc_upsert(log_stream: DataFrame, store: UpsertStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep current-state internal payments up to date as change extracts land.

    ``log_stream`` carries the raw change-log columns and ``batch``.  Rows are
    validated like the batch ingest; ``read_payments`` equals the batch ingest
    over all rows seen so far, whatever their order.
    """
    return _start(log_stream, PAYMENTS, store, checkpoint, available_now)


def stream_merchant_upsert(log_stream: DataFrame, store: UpsertStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current merchant dimension up to date from the register's changes."""
    return _start(log_stream, MERCHANTS, store, checkpoint, available_now)


def read_payments(store: UpsertStore) -> DataFrame:
    return store.read(PAYMENTS)


def read_merchants(store: UpsertStore) -> DataFrame:
    return store.read(MERCHANTS)
