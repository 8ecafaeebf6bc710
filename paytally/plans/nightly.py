"""The nightly job: from the processor's CSV files to published ledger and daily figures.

Each dated file is checked against its run first.  Only dates whose file holds as
many lines as the run declared are published; a date that is held back keeps what was
published before.  Every write replaces whole dates, so a rerun or a restart after a
stop ends with the same store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.plans import marts
from paytally.plans.context import CsvInputs
from paytally.plans.daily import RunStore, _now, _run_row
from paytally.plans.ingest import SETTLEMENT_OUTPUT, settlement_quarantine
from paytally.operators.validate import with_file_date
from paytally.schemas import MATCHED
from paytally.sources.sinks import read_partitioned, replace_partitions

PUBLISHED, HELD = "PUBLISHED", "HELD"
JOB = "nightly"


def check_files(inputs: CsvInputs) -> DataFrame:
    """One row per dated file: declared, raw, valid and rejected lines, and the verdict."""
    rejected = F.count_if(F.size("reasons") > 0)
    files = inputs.lines_typed.groupBy("reference_date").agg(
        F.count(F.lit(1)).alias("raw_lines"), rejected.alias("rejected_lines")
    )
    declared = inputs.runs_current.filter("is_final").select(
        "reference_date", F.col("total_transactions").alias("declared_lines")
    )
    ties = F.col("declared_lines").eqNullSafe(F.col("raw_lines"))
    return files.join(declared, "reference_date", "left").select(
        "reference_date",
        "declared_lines",
        "raw_lines",
        (F.col("raw_lines") - F.col("rejected_lines")).alias("valid_lines"),
        "rejected_lines",
        F.when(ties, PUBLISHED).otherwise(HELD).alias("verdict"),
    )


def _record(store: RunStore, dates: list[dt.date], status: str, started: dt.datetime) -> None:
    if dates:
        op, done = ("I", None) if status == "IN_PROGRESS" else ("U", _now())
        store.record_run([_run_row(d, status, None, started, op, JOB, done) for d in dates])


def publish_nightly(inputs: CsvInputs, root: str) -> DataFrame:
    """Check every dated file, publish the dates that tie, and return the stored checks.

    ``root`` is the lasting store: ``settlement_lines``, ``ledger``,
    ``ops_daily_health`` and ``cfo_daily_volume`` hold published dates only;
    ``settlement_quarantine`` and ``checks`` hold every date.  Runs of held
    dates are recorded as FAILED.
    """
    store = RunStore(inputs.spark, root)
    # One row per calendar date, here and in every list of dates below.
    checks = check_files(inputs).checkpoint()
    verdicts = {r["reference_date"]: r["verdict"] for r in checks.collect()}
    dates = sorted(verdicts)
    tied = [d for d in dates if verdicts[d] == PUBLISHED]
    started = _now()
    _record(store, dates, "IN_PROGRESS", started)
    try:
        rejected = with_file_date(settlement_quarantine(inputs))
        replace_partitions(rejected, f"{root}/settlement_quarantine", "reference_date", dates)
        ledger = inputs.ledger.checkpoint()
        tables = {
            "settlement_lines": (inputs.lines.select(*SETTLEMENT_OUTPUT), "reference_date"),
            "ledger": (ledger, "reference_date"),
            "ops_daily_health": (marts.daily_health(ledger), "reference_date"),
            "cfo_daily_volume": (marts.cfo_daily_volume(inputs), "day"),
        }
        for name, (table, day) in tables.items():
            replace_partitions(table.filter(F.col(day).isin(tied)), f"{root}/{name}", day, tied)
        counts = ledger.groupBy("reference_date").agg(
            F.count(F.lit(1)).alias("ledger_rows"), F.count_if(F.col("category") == MATCHED).alias("matched")
        )
        results = checks.join(counts, "reference_date", "left").fillna(0, ["ledger_rows", "matched"])
        replace_partitions(results, f"{root}/checks", "reference_date", dates)
    except Exception:
        _record(store, dates, "FAILED", started)
        raise
    _record(store, tied, "COMPLETED", started)
    _record(store, [d for d in dates if d not in set(tied)], "FAILED", started)
    return read_partitioned(inputs.spark, f"{root}/checks", results.schema).select(
        "reference_date", "declared_lines", "raw_lines", "valid_lines", "rejected_lines", "ledger_rows", "matched", "verdict"
    )
