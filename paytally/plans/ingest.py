"""Ingest jobs: typed, validated, reduced internal payments and file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.cdc import cdc_current_state, cdc_dedup_replays
from paytally.operators.validate import feed_column
from paytally.plans.context import Inputs

PAYMENT_COLUMNS = [
    "transaction_id",
    "id",
    "merchant_id",
    "amount",
    "currency",
    "status",
    "description",
    "payment_method",
    "created_at",
    "updated_at",
    "replay_count",
]

# Deterministic order among changes of one id at the same instant and
# operation (copies of one row, by the extract's promise).
CHANGE_TIEBREAK = ["updated_at", "status", "amount", "merchant_id", "currency", "payment_method"]


def reduce_internal(valid_log: DataFrame) -> DataFrame:
    """Current state per row id, then the lowest id per payment.

    Per ``id`` the change with the latest ``_timestamp`` wins (ties I < U < D);
    ids whose current change is a delete are dropped.  Per ``transaction_id``
    the lowest id is kept and ``replay_count`` counts the others.  Neither the
    batch holding a row nor row order changes the outcome.
    """
    current = cdc_current_state(valid_log, ["id"], ts="_ts", op="Op", tiebreak=CHANGE_TIEBREAK)
    kept = current.select(*[c for c in PAYMENT_COLUMNS if c != "replay_count"])
    return cdc_dedup_replays(kept).select(*PAYMENT_COLUMNS)


def internal_payments_ingest(inputs: Inputs) -> DataFrame:
    """One typed current-state row per internal payment."""
    return inputs.payments


def internal_quarantine(inputs: Inputs) -> DataFrame:
    """Every internal change row failing validation, with all its reasons."""
    return inputs.txn_rejected.select(
        "batch",
        "id",
        F.col("raw_transaction_id").alias("transaction_id"),
        "Op",
        F.col("raw_timestamp").alias("_timestamp"),
        "reasons",
    )


def txn_batches_union(inputs: Inputs) -> DataFrame:
    """Both raw batches by column name, every row kept, values untouched."""
    return inputs.txn_log.select(
        "batch",
        "id",
        "transaction_id",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "description",
        "created_at",
        "updated_at",
        "Op",
        "_timestamp",
        "payment_method",
    )


def replayed_inserts(inputs: Inputs) -> DataFrame:
    """Payments whose insert arrived again under a new id.

    Over distinct valid insert rows, grouped by payment: the lowest id is kept,
    the others are replays (ascending).  Copies of one row are not replays.
    """
    inserts = inputs.txn_valid.filter(F.col("Op") == "I").select("transaction_id", "id", "_ts")
    grouped = inserts.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"),
    )
    return grouped.filter(F.size("ids") >= 2).select(
        "transaction_id",
        F.element_at("ids", 1).alias("kept_id"),
        F.slice("ids", 2, F.size("ids")).alias("replay_ids"),
        (F.size("ids") - 1).cast("int").alias("replay_count"),
        "first_seen",
        "last_seen",
    )


SETTLEMENT_OUTPUT = [
    "reference_date",
    "file_name",
    "transaction_id",
    "merchant_id",
    "amount",
    "currency",
    "settled_at",
    "processor_reference",
    "status",
    "amount_repaired",
    "tz_repaired",
    "merchant_repaired",
    "line_count",
]


def settlement_file_ingest(inputs: Inputs) -> DataFrame:
    """Distinct valid lines of the dated files, typed, with repair flags."""
    return inputs.lines.select(*SETTLEMENT_OUTPUT)


def settlement_quarantine(inputs: Inputs) -> DataFrame:
    """Every rejected line of a dated file (copies kept) with its raw text."""
    return inputs.lines_rejected.select(
        "file_name",
        *[F.col(f"raw_{c}").alias(c) for c in [
            "transaction_id",
            "merchant_id",
            "amount",
            "currency",
            "settled_at",
            "processor_reference",
            "status",
        ]],
        "reasons",
        *feed_column(inputs.lines_rejected),
    )


def latest_day_extract(inputs: Inputs) -> DataFrame:
    """Valid lines of the most recent business date.

    The latest date is a scalar subquery; the undated copy of the latest file
    is never read, so that day is not counted twice.
    """
    lines = inputs.lines
    return lines.filter(F.col("reference_date") == inputs.as_of_date).select(
        "reference_date",
        "file_name",
        "transaction_id",
        "merchant_id",
        "amount",
        "currency",
        "settled_at",
        "processor_reference",
        "status",
        "line_count",
    )
