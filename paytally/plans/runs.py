"""Reconciliation-run change log: current state, history, health, totals.

The run log is small (a handful of rows per business date), but every job
here is still a plain DataFrame plan so it scales with years of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import cdc_time, payment_key, run_id_of
from paytally.operators.cdc import cdc_current_state, cdc_history
from paytally.plans.context import Inputs

STUCK_AFTER_HOURS = 6


def type_run_log(runs: DataFrame) -> DataFrame:
    return runs.select(
        F.col("id").alias("run_id"),
        F.try_to_date(F.trim("reference_date"), "yyyy-MM-dd").alias("reference_date"),
        "file_name",
        "status",
        "total_transactions",
        cdc_time("started_at").alias("started_at"),
        cdc_time("completed_at").alias("completed_at"),
        cdc_time("created_at").alias("created_at"),
        "Op",
        cdc_time("_timestamp").alias("_ts"),
    )


def run_log_current(runs: DataFrame) -> DataFrame:
    """Current state of each run, with each date's final run marked.

    The final run of a date is its COMPLETED run with the latest
    ``completed_at`` (ties: higher id); on a date without one, the run with
    the latest ``started_at`` (ties: higher id).
    """
    typed = type_run_log(runs)
    current = cdc_current_state(
        typed, ["run_id"], ts="_ts", op="Op", tiebreak=["completed_at", "status", "total_transactions"]
    )
    completed = F.col("status") == "COMPLETED"
    w = Window.partitionBy("reference_date").orderBy(
        F.when(completed, 1).otherwise(0).desc(),
        F.when(completed, F.col("completed_at")).desc_nulls_last(),
        F.when(~completed, F.col("started_at")).desc_nulls_last(),
        F.col("run_id").desc(),
    )
    minutes = F.floor(
        (F.unix_timestamp("completed_at") - F.unix_timestamp("started_at")) / F.lit(60)
    ).cast("bigint")
    return current.select(
        "run_id",
        "reference_date",
        "file_name",
        "status",
        "total_transactions",
        "started_at",
        "completed_at",
        minutes.alias("duration_minutes"),
        (F.row_number().over(w) == 1).alias("is_final"),
    )


def run_history(inputs: Inputs) -> DataFrame:
    """Type-2 history of each run's status."""
    hist = cdc_history(type_run_log(inputs.raw("recon_runs")), ["run_id"], ts="_ts", op="Op")
    return hist.select(
        "run_id", "valid_from", "valid_to", "is_current", "status", "reference_date", "completed_at"
    )


def ops_run_health(
    inputs: Inputs,
    date_from: dt.date,
    date_to: dt.date,
    as_of: dt.datetime,
) -> DataFrame:
    """Per calendar date in the range: MISSING, STUCK, RUNNING, FAILED, RECOVERED or OK."""
    spark = inputs.spark
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(date_from), F.lit(date_to))).alias("calendar_date")
    )
    cur = inputs.runs_current
    per_date = cur.groupBy("reference_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
        F.max_by(
            F.struct("run_id", "status", "duration_minutes", "started_at"),
            F.col("is_final").cast("int"),
        ).alias("final"),
    )
    joined = calendar.join(per_date, F.col("calendar_date") == F.col("reference_date"), "left")
    status = F.col("final.status")
    stuck_before = F.lit(as_of) - F.expr(f"INTERVAL {STUCK_AFTER_HOURS} HOURS")
    health = (
        F.when(F.col("runs").isNull(), F.lit("MISSING"))
        .when((status == "IN_PROGRESS") & (F.col("final.started_at") < stuck_before), F.lit("STUCK"))
        .when(status == "IN_PROGRESS", F.lit("RUNNING"))
        .when(status == "FAILED", F.lit("FAILED"))
        .when((status == "COMPLETED") & (F.col("failed_runs") > 0), F.lit("RECOVERED"))
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        "calendar_date",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        F.col("final.run_id").alias("final_run_id"),
        status.alias("final_status"),
        F.col("final.duration_minutes").alias("final_duration_minutes"),
        health.alias("health"),
    )


def _raw_file_lines(inputs: Inputs) -> DataFrame:
    """Raw lines per file name (copies and invalid lines counted)."""
    return inputs.settlement_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_lines"))


def run_file_totals(inputs: Inputs) -> DataFrame:
    """One row per business date with a file or standing results.

    ``file_lines`` counts the date's raw lines (0 without a file); ``results``
    counts standing recorded results; run id and file name come from the
    date's final run.
    """
    from paytally.operators.validate import with_file_date

    files = (
        with_file_date(inputs.settlement_lines)
        .filter(F.col("reference_date").isNotNull())
        .groupBy("reference_date")
        .agg(F.count(F.lit(1)).alias("file_lines"))
    )
    results = inputs.recorded_current.groupBy("reference_date").agg(F.count(F.lit(1)).alias("results"))
    final = inputs.runs_current.filter("is_final").select("reference_date", "run_id", "file_name")
    dates = files.join(results, "reference_date", "full_outer")
    return dates.join(final, "reference_date", "left").select(
        "reference_date",
        "run_id",
        "file_name",
        F.coalesce("file_lines", F.lit(0)).cast("bigint").alias("file_lines"),
        F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
    )


def run_control_totals(inputs: Inputs) -> DataFrame:
    """Tie each run's declared total to its file's lines and its results.

    All counts are over raw lines: a reversal that fails validation still
    counts as an orphan if no internal payment has its key.
    """
    runs = inputs.runs_current
    file_lines = _raw_file_lines(inputs)
    results = (
        inputs.raw("recon_results")
        .filter(F.col("processor_amount").isNotNull() & ~F.isnan("processor_amount"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("processor_results"))
    )
    orphans = (
        inputs.settlement_lines.filter(F.upper(F.trim("status")) == "REVERSED")
        .select("file_name", payment_key("transaction_id").alias("transaction_id"))
        .join(inputs.payments.select("transaction_id"), "transaction_id", "left_anti")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("orphan_lines"))
    )
    out = (
        runs.join(file_lines, "file_name", "left")
        .join(results, "run_id", "left")
        .join(orphans, "file_name", "left")
        .select(
            "run_id",
            "reference_date",
            "status",
            F.col("total_transactions").alias("declared"),
            F.coalesce("file_lines", F.lit(0)).cast("bigint").alias("file_lines"),
            F.coalesce("processor_results", F.lit(0)).cast("bigint").alias("processor_results"),
            F.coalesce("orphan_lines", F.lit(0)).cast("bigint").alias("orphan_lines"),
        )
    )
    return (
        out.withColumn("line_gap", F.col("declared") - F.col("file_lines"))
        .withColumn("result_gap", F.col("declared") - (F.col("processor_results") + F.col("orphan_lines")))
        .withColumn("ties", (F.col("line_gap") == 0) & (F.col("result_gap") == 0))
    )


def emit_run_cdc(run_totals: DataFrame, seed: int = 42) -> DataFrame:
    """Expand per-date run totals into an IN_PROGRESS insert and a COMPLETED update.

    ``run_totals`` has ``reference_date`` and ``file_lines``.  The duration,
    5 to 90 minutes, is a hash draw of (seed, date) so reruns agree.
    """
    started = F.to_timestamp(F.concat(F.date_format("reference_date", "yyyy-MM-dd"), F.lit(" 02:00:00")))
    draw = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("run"), F.col("reference_date").cast("string"))), 1, 8), 16, 10).cast("bigint")
    minutes = (F.lit(5) + draw % 86).cast("int")
    base = run_totals.select(
        run_id_of("reference_date").alias("run_id"),
        "reference_date",
        F.concat(F.lit("settlement_"), F.date_format("reference_date", "yyyy-MM-dd"), F.lit(".csv")).alias(
            "file_name"
        ),
        F.col("file_lines").cast("bigint").alias("total_transactions"),
        started.alias("started_at"),
        F.timestamp_add("MINUTE", minutes, started).alias("done_at"),
    )
    rows = F.inline(
        F.array(
            F.struct(F.lit("IN_PROGRESS").alias("status"), F.lit(None).cast("timestamp").alias("completed_at"), F.lit("I").alias("Op")),
            F.struct(F.lit("COMPLETED").alias("status"), F.col("done_at").alias("completed_at"), F.lit("U").alias("Op")),
        )
    )
    return base.select("*", rows).select(
        "run_id", "reference_date", "file_name", "status", "total_transactions", "started_at", "completed_at", "Op"
    )
