"""Exception lists for investigation: late, orphaned, conflicting, duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import merchant_code
from paytally.operators.validate import dated_lines
from paytally.plans.context import Inputs
from paytally.schemas import SETTLEMENT_FIELDS, WINDOW_DAYS


def late_settlements(inputs: Inputs) -> DataFrame:
    """Lines settled more than seven days after their payment's creation.

    Such a pair falls outside the window, so the ledger holds it as one
    UNRECONCILED_PROCESSOR and one UNRECONCILED_INTERNAL row; this list links
    them.  ``days_late`` is 1 for one day past the window.
    """
    p = inputs.payments.select(
        "transaction_id",
        F.to_date("created_at").alias("created_date"),
        F.col("amount").alias("internal_amount"),
    )
    lines = inputs.lines.select(
        "transaction_id",
        "processor_reference",
        "reference_date",
        F.col("amount").alias("processor_amount"),
        F.col("status").alias("processor_status"),
    )
    j = lines.join(p, "transaction_id", "inner")
    after = F.datediff("reference_date", "created_date")
    return j.filter(after > WINDOW_DAYS).select(
        "transaction_id",
        "processor_reference",
        "reference_date",
        "created_date",
        after.cast("int").alias("days_after_creation"),
        (after - WINDOW_DAYS).cast("int").alias("days_late"),
        "internal_amount",
        "processor_amount",
        "processor_status",
    )


def orphan_lines(inputs: Inputs) -> DataFrame:
    """REVERSED valid lines whose payment has no internal row at all.

    An anti join, not ``NOT IN``: a null key never matches and never empties
    the result.
    """
    keys = inputs.payments.select("transaction_id")
    return inputs.lines.filter(F.col("status") == "REVERSED").join(keys, "transaction_id", "left_anti")


def orphan_reversals(inputs: Inputs) -> DataFrame:
    return orphan_lines(inputs).select(
        "reference_date",
        "transaction_id",
        "processor_reference",
        "merchant_id",
        "amount",
        "currency",
        "settled_at",
        F.coalesce(F.col("processor_reference").startswith("PS-ORPHAN-"), F.lit(False)).alias(
            "is_planted_orphan"
        ),
        "line_count",
    )


def failed_payments_settled(inputs: Inputs) -> DataFrame:
    """Paired ledger rows the processor SETTLED but the company holds FAILED or PENDING."""
    led = inputs.ledger
    return led.filter(
        F.col("internal_amount").isNotNull()
        & F.col("processor_amount").isNotNull()
        & (F.col("processor_status") == "SETTLED")
        & F.col("internal_status").isin("FAILED", "PENDING")
    ).select(
        "reference_date",
        "transaction_id",
        "processor_reference",
        "internal_status",
        "category",
        "processor_amount",
        "currency",
    )


def side_attribute_conflicts(inputs: Inputs) -> DataFrame:
    """Paired rows whose sides disagree on merchant or currency (warnings only)."""
    led = inputs.ledger_wide.filter(
        F.col("internal_amount").isNotNull() & F.col("processor_amount").isNotNull()
    )
    im, pm = merchant_code("i_merchant_id"), merchant_code("p_merchant_id")
    merchant_conflict = ~im.eqNullSafe(pm)
    currency_conflict = ~F.col("i_currency").eqNullSafe(F.col("p_currency"))
    return (
        led.select(
            "reference_date",
            "transaction_id",
            "processor_reference",
            F.col("i_merchant_id").alias("internal_merchant_id"),
            F.col("p_merchant_id").alias("processor_merchant_id"),
            F.col("i_currency").alias("internal_currency"),
            F.col("p_currency").alias("processor_currency"),
            merchant_conflict.alias("merchant_conflict"),
            currency_conflict.alias("currency_conflict"),
        ).filter(F.col("merchant_conflict") | F.col("currency_conflict"))
    )


def null_merchant_recovery(inputs: Inputs) -> DataFrame:
    """Fill a payment's missing merchant from its file lines, else UNKNOWN."""
    missing = inputs.payments.filter(F.col("merchant_id").isNull()).select("transaction_id")
    from_lines = (
        inputs.lines.filter(F.col("merchant_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("merchant_id").alias("line_merchant"))
    )
    j = missing.join(from_lines, "transaction_id", "left")
    return j.select(
        "transaction_id",
        F.coalesce("line_merchant", F.lit("UNKNOWN")).alias("recovered_merchant_id"),
        F.when(F.col("line_merchant").isNotNull(), F.lit("PROCESSOR")).otherwise(F.lit("NONE")).alias("source"),
    )


def reversal_pairs(inputs: Inputs) -> DataFrame:
    """Each REVERSED line with the latest SETTLED line of its payment not after it.

    A carry-forward in two levels, so no payment's lines are sorted whole in
    one task: within each (payment, settlement date) a running
    ``last(..., ignorenulls)`` ordered by time (SETTLED before REVERSED at one
    instant) finds the latest earlier settlement of that date; the latest
    settlement of each earlier date comes from per-date maxima carried
    forward over the payment's dates (bounded by the calendar).  Among
    settlements at one instant the highest reference, then the latest file
    date, wins.
    """
    lines = inputs.lines.filter(F.col("transaction_id").isNotNull()).withColumn("_day", F.to_date("settled_at"))
    is_settled = F.col("status") == "SETTLED"
    settled = F.struct(
        F.col("settled_at").alias("at"),
        F.col("processor_reference").alias("ref"),
        F.col("reference_date").alias("date"),
        F.col("amount").alias("amount"),
    )
    local_w = (
        Window.partitionBy("transaction_id", "_day")
        .orderBy(
            F.col("settled_at"),
            F.when(is_settled, 0).otherwise(1),
            F.col("processor_reference"),
            F.col("reference_date"),
            F.col("amount"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = lines.withColumn("_local", F.last(F.when(is_settled, settled), ignorenulls=True).over(local_w))
    per_day = (
        lines.filter(is_settled)
        .groupBy("transaction_id", "_day")
        .agg(F.max(settled).alias("_day_last"))
    )
    carry_w = Window.partitionBy("transaction_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    rev_days = lines.filter(F.col("status") == "REVERSED").select("transaction_id", "_day").distinct()
    # Dates with reversals but no settlement need the carry as well.
    all_days = per_day.select("transaction_id", "_day", F.lit(True).alias("_has")).unionByName(
        rev_days.withColumn("_has", F.lit(False))
    )
    carry_all = all_days.groupBy("transaction_id", "_day").agg(F.max("_has").alias("_has")).join(
        per_day, ["transaction_id", "_day"], "left"
    ).select(
        "transaction_id",
        "_day",
        F.last("_day_last", ignorenulls=True).over(carry_w).alias("_before"),
    )
    rev = local.filter(F.col("status") == "REVERSED").join(carry_all, ["transaction_id", "_day"], "left")
    prev = F.coalesce(F.col("_local"), F.col("_before"))
    rev = rev.withColumn("prev", prev)
    seconds = F.unix_timestamp("settled_at") - F.unix_timestamp("prev.at")
    return rev.select(
        "transaction_id",
        F.col("processor_reference").alias("reversal_reference"),
        F.col("reference_date").alias("reversal_date"),
        F.col("prev.ref").alias("settled_reference"),
        F.col("prev.date").alias("settled_date"),
        F.floor(seconds / F.lit(86400)).cast("int").alias("days_between"),
        (F.col("prev.amount") == F.col("amount")).alias("amount_equal"),
        F.col("prev").isNotNull().alias("has_settlement"),
    )


def duplicate_file_lines(inputs: Inputs) -> DataFrame:
    """Raw lines sent more than once, within a file or across dated files."""
    raw = dated_lines(inputs.settlement_lines)
    g = raw.groupBy(*SETTLEMENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )
    return g.filter(F.col("copies") > 1)


def misdated_file_lines(inputs: Inputs) -> DataFrame:
    """Valid lines whose settlement date differs from their file's business date."""
    lines = inputs.lines
    off = F.datediff(F.to_date("settled_at"), F.col("reference_date"))
    return lines.filter(off != 0).select(
        "reference_date",
        "transaction_id",
        "processor_reference",
        "settled_at",
        off.cast("int").alias("days_off"),
    )
