"""Compliance: per-payment audit timelines and type-2 payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import cdc_time, is_payment_key, payment_key
from paytally.operators.cdc import cdc_history
from paytally.operators.sequence import number_within
from paytally.plans.context import Inputs

TRAIL_COLUMNS = ["transaction_id", "event_time", "event_type", "source", "detail"]


def _amount_text(c: str) -> F.Column:
    return F.col(c).cast("decimal(18,2)").cast("string")


def _event_id(rows: DataFrame, leave_out: tuple[str, ...] = ()) -> F.Column:
    """128 bits over all columns of a source row, so events that merely look alike stay apart."""
    # The column's number goes before each value: hashing skips nulls.
    values = [c for n, name in enumerate(rows.columns) if name not in leave_out for c in (F.lit(n), F.col(name))]
    return F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(half), *values)), 16, "0") for half in ("a", "b"))).alias("event_id")


def audit_events(inputs: Inputs) -> DataFrame:
    """Every internal change, file line and recorded verdict as one event row with a stable ``event_id``.

    The source of a verdict is its run id; :func:`with_run_status` adds the run's status.
    """
    rows = inputs.txn_valid.drop("raw_transaction_id", "raw_timestamp", "reasons")
    changes = rows.select(
        _event_id(rows),
        "transaction_id",
        F.col("_ts").alias("event_time"),
        F.concat(F.lit("CHANGE_"), F.col("Op")).alias("event_type"),
        F.when(F.col("batch") == 1, F.lit("txn_log_v1")).otherwise(F.lit("txn_log_v2")).alias("source"),
        F.concat_ws(" ", F.col("status"), _amount_text("amount")).alias("detail"),
    ).dropDuplicates(["event_id"])
    lines = inputs.lines.select(
        _event_id(inputs.lines, leave_out=("line_count",)),
        "transaction_id",
        F.col("settled_at").alias("event_time"),
        F.col("status").alias("event_type"),
        F.col("file_name").alias("source"),
        _amount_text("amount").alias("detail"),
    )
    results = inputs.raw("recon_results")
    verdicts = (
        results.select(
            _event_id(results),
            payment_key("transaction_id").alias("transaction_id"),
            cdc_time("_timestamp").alias("event_time"),
            F.lit("VERDICT").alias("event_type"),
            F.col("run_id").cast("string").alias("source"),
            F.col("category").alias("detail"),
        )
        .filter(is_payment_key(F.col("transaction_id")))
    )
    return changes.unionByName(lines).unionByName(verdicts)


def with_run_status(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Complete the source of verdicts to run id and current run status."""
    status = runs.select(F.col("run_id").cast("string").alias("source"), F.col("status").alias("run_status"))
    verdicts = (
        events.filter("event_type = 'VERDICT'")
        .join(status, "source", "left")
        .withColumn("source", F.concat_ws(" ", "source", F.coalesce("run_status", F.lit("UNKNOWN"))))
        .select(*TRAIL_COLUMNS)
    )
    return events.filter("event_type <> 'VERDICT'").select(*TRAIL_COLUMNS).unionByName(verdicts)


def number_events(events: DataFrame) -> DataFrame:
    """``seq`` numbers each payment's events from 1 by time, type, source, detail.

    Numbering runs per payment and event date with per-date offsets, so a
    payment with an outsized history is spread over its dates.
    """
    order = [F.col("event_time").asc_nulls_last(), F.col("event_type"), F.col("source"), F.col("detail")]
    numbered = number_within(events, "transaction_id", F.to_date("event_time"), order)
    return numbered.select("transaction_id", "seq", *TRAIL_COLUMNS[1:])


def compliance_audit_trail(inputs: Inputs) -> DataFrame:
    """One ordered timeline per payment of changes, file lines and verdicts."""
    return number_events(with_run_status(audit_events(inputs), inputs.runs_current))


def payment_status_history(inputs: Inputs) -> DataFrame:
    """Type-2 history of each payment's status and amount.

    Replayed inserts under an id other than the kept (lowest) one are left
    out; each id's changes then form versions ordered by change time.
    """
    rows = inputs.txn_valid.select("transaction_id", "id", "Op", "_ts", "status", "amount", "merchant_id").dropDuplicates()
    # The kept insert id per payment: an aggregation combined map-side.
    kept = rows.filter(F.col("Op") == "I").groupBy("transaction_id").agg(F.min("id").alias("_kept"))
    rows = rows.join(kept, "transaction_id", "left").filter(
        (F.col("Op") != "I") | (F.col("id") == F.col("_kept"))
    )
    hist = cdc_history(rows.drop("_kept"), ["id"], ts="_ts", op="Op")
    return hist.select("transaction_id", "id", "valid_from", "valid_to", "is_current", "status", "amount", "merchant_id")
