"""Matching of processor lines against internal payments.

Rules:

* A line pairs with the internal payment of equal ``transaction_id`` whose UTC
  creation date lies in ``[reference_date - 7, reference_date]`` (eight dates).
* A pair whose amounts differ by at most 0.01, in exact decimals and in the
  row's own currency, is MATCHED; a larger difference is MISMATCHED.
* A line without a pair is UNRECONCILED_PROCESSOR; a payment without a line is
  UNRECONCILED_INTERNAL.  Status, merchant and currency never change the
  category.

Joins always keep ``transaction_id`` as an equality key, so Spark plans a
sort-merge (or hash) join instead of a nested loop; the date window is an
extra condition evaluated inside the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import run_id_of
from paytally.operators.validate import feed_column
from paytally.schemas import (
    LEDGER_COLUMNS,
    MATCHED,
    MISMATCHED,
    MONEY,
    RUN_RESULT_COLUMNS,
    TOLERANCE,
    UNRECONCILED_INTERNAL,
    UNRECONCILED_PROCESSOR,
    WINDOW_DAYS,
)


def internal_side(payments: DataFrame) -> DataFrame:
    """Columns of the internal payments the matching needs, prefixed ``i_``."""
    return payments.select(
        F.col("transaction_id").alias("i_tid"),
        F.col("merchant_id").alias("i_merchant_id"),
        F.col("currency").alias("i_currency"),
        F.col("amount").alias("internal_amount"),
        F.col("status").alias("internal_status"),
        F.col("created_at"),
        F.to_date("created_at").alias("created_date"),
        F.lit(True).alias("i_present"),
    )


def processor_side(lines: DataFrame) -> DataFrame:
    """Columns of the typed lines the matching needs, prefixed ``p_``."""
    return lines.select(
        F.col("transaction_id").alias("p_tid"),
        F.col("reference_date").alias("p_reference_date"),
        F.col("file_name"),
        F.col("processor_reference"),
        F.col("merchant_id").alias("p_merchant_id"),
        F.col("currency").alias("p_currency"),
        F.col("amount").alias("processor_amount"),
        F.col("status").alias("processor_status"),
        F.col("settled_at"),
        F.lit(True).alias("p_present"),
        *feed_column(lines),
    )


def in_window(reference_date: Column, created_date: Column, days: int = WINDOW_DAYS) -> Column:
    """Creation date within ``[reference_date - days, reference_date]``."""
    return F.datediff(reference_date, created_date).between(0, days)


def classify(paired: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Category and differences of joined rows.

    Which side exists is read from the presence markers, never from null
    amounts.  ``difference`` is absolute and ``signed_difference`` is
    processor minus internal; both are null unless the row is paired.
    """
    both = F.coalesce(F.col("i_present"), F.lit(False)) & F.coalesce(F.col("p_present"), F.lit(False))
    signed = F.when(both, (F.col("processor_amount") - F.col("internal_amount")).cast(MONEY))
    diff = F.abs(signed).cast(MONEY)
    category = (
        F.when(both & (diff <= F.lit(tolerance).cast(MONEY)), F.lit(MATCHED))
        .when(both, F.lit(MISMATCHED))
        .when(F.col("p_present"), F.lit(UNRECONCILED_PROCESSOR))
        .otherwise(F.lit(UNRECONCILED_INTERNAL))
    )
    return (
        paired.withColumn("signed_difference", signed)
        .withColumn("difference", diff)
        .withColumn("category", category)
    )


def _result_columns(df: DataFrame, reference_date: Column) -> DataFrame:
    return df.select(
        reference_date.alias("reference_date"),
        F.coalesce("p_tid", "i_tid").alias("transaction_id"),
        F.col("processor_reference"),
        F.coalesce("i_merchant_id", "p_merchant_id").alias("merchant_id"),
        F.coalesce("i_currency", "p_currency").alias("currency"),
        "category",
        "internal_amount",
        "processor_amount",
        "difference",
        "signed_difference",
        "internal_status",
        "processor_status",
        "created_at",
        "settled_at",
        "file_name",
        "created_date",
        "p_present",
        "i_present",
        "i_merchant_id",
        "p_merchant_id",
        "i_currency",
        "p_currency",
        *feed_column(df),
    ).withColumn("run_id", run_id_of("reference_date"))


def reconcile_ledger(
    payments: DataFrame,
    lines: DataFrame,
    as_of: Column | None = None,
    wide: bool = False,
    dates: Iterable[dt.date] | None = None,
) -> DataFrame:
    """The all-dates ledger: every line and every payment reaches a row.

    Each line gives one row: a left join to the payment of equal
    ``transaction_id`` inside the window (payments are unique per key, so
    nothing multiplies) makes it paired or UNRECONCILED_PROCESSOR.  Each
    payment no line pairs with gives one UNRECONCILED_INTERNAL row dated by
    its creation date: an anti join against the set of file dates per key.

    Both joins keep the key as an equality condition and are skew-safe: a
    left join lets adaptive execution split a hot key's lines across tasks,
    and the per-key date sets are combined map-side before they shuffle, so
    a key with millions of copies arrives as at most one row per date.
    ``is_open`` marks internal-only rows whose window is still open at
    ``as_of`` (default: the latest ``reference_date`` among the lines).
    Lines that name their ``processor`` pass it on to their rows.
    ``wide`` also keeps each side's own merchant and currency (``i_*``,
    ``p_*``) for conflict checks.  With ``dates``, only rows of these dates are made;
    lines of other dates then serve only to tell which payments are paired.
    """
    i = internal_side(payments)
    p = processor_side(lines)
    wanted = None if dates is None else sorted(dates)
    if wanted is not None:
        p = p.filter(F.col("p_reference_date").isin(wanted))
    if as_of is None:
        as_of = lines.select(F.max("reference_date")).scalar()
    line_rows = p.join(
        i,
        (F.col("p_tid") == F.col("i_tid")) & in_window(F.col("p_reference_date"), F.col("created_date")),
        "left",
    )
    file_dates = lines.groupBy(F.col("transaction_id").alias("d_tid")).agg(F.collect_set("reference_date").alias("d_dates"))
    paired_somewhere = F.exists("d_dates", lambda d: in_window(d, F.col("created_date")))
    unpaired = i if wanted is None else i.filter(F.col("created_date").isin(wanted))
    internal_only = unpaired.join(file_dates, (F.col("i_tid") == F.col("d_tid")) & paired_somewhere, "left_anti")
    empty_line = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in p.schema.fields
    ]
    internal_rows = internal_only.select(*empty_line, *i.columns)
    joined = line_rows.unionByName(internal_rows)
    out = _result_columns(classify(joined), F.coalesce("p_reference_date", "created_date"))
    is_open = F.when(
        F.col("category") == UNRECONCILED_INTERNAL,
        F.date_add("created_date", WINDOW_DAYS) > as_of,
    ).otherwise(F.lit(False))
    out = out.withColumn("is_open", is_open)
    columns = [*LEDGER_COLUMNS, *feed_column(lines)]
    if wide:
        return out.select(*columns, "i_merchant_id", "p_merchant_id", "i_currency", "p_currency")
    return out.select(*columns)


def window_bounds(reference_date: dt.date) -> tuple[dt.date, dt.date]:
    """First and last creation date in scope for a run of ``reference_date``."""
    return reference_date - dt.timedelta(days=WINDOW_DAYS), reference_date


def _lines_then_unpaired(p: DataFrame, i: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Lines left-joined to their payment, plus payments no line names.

    ``keys`` pairs line-side and payment-side key columns.  Payments are
    unique per key, so the left join never multiplies lines and adaptive
    execution may split a hot key's lines; the unpaired payments come from
    an anti join against the distinct line keys, combined map-side.
    """
    cond = None
    for a, b in keys:
        c = F.col(a) == F.col(b)
        cond = c if cond is None else cond & c
    line_rows = p.join(i, cond, "left")
    line_keys = p.select(*[F.col(a).alias(f"_k{n}") for n, (a, _) in enumerate(keys)]).distinct()
    anti = None
    for n, (_, b) in enumerate(keys):
        c = F.col(b) == F.col(f"_k{n}")
        anti = c if anti is None else anti & c
    unpaired = i.join(line_keys, anti, "left_anti")
    empty_line = [F.lit(None).cast(f.dataType).alias(f.name) for f in p.schema.fields]
    return line_rows.unionByName(unpaired.select(*empty_line, *i.columns))


def reconcile_run(payments: DataFrame, lines: DataFrame, reference_date: dt.date) -> DataFrame:
    """The literal daily run: one date's file against payments in its window.

    Internal scope is ``created_at`` in ``[D-7 00:00Z, D+1 00:00Z)``; both
    sides are filtered before they join so partition pruning on the stored
    tables applies.  Payments outside scope never appear; a line whose
    payment is out of scope is UNRECONCILED_PROCESSOR.
    """
    lo, hi = window_bounds(reference_date)
    d = F.lit(reference_date)
    scoped = payments.filter(
        (F.col("created_at") >= F.lit(dt.datetime.combine(lo, dt.time())))
        & (F.col("created_at") < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())))
    )
    if "created_date" in payments.columns:
        # A stored table partitioned by creation date: prune to the window.
        scoped = scoped.filter(F.col("created_date").between(F.lit(lo), F.lit(hi)))
    day = lines.filter(F.col("reference_date") == d)
    joined = _lines_then_unpaired(processor_side(day), internal_side(scoped), [("p_tid", "i_tid")])
    return _result_columns(classify(joined), d).select(*RUN_RESULT_COLUMNS)


def reconcile_runs(payments: DataFrame, lines: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Many literal daily runs at once, one set-based plan.

    ``run_dates`` holds one ``reference_date`` per run to perform, so it is
    bounded by the number of calendar days.  Lines and payments meet on
    ``transaction_id`` alone; only afterwards is a payment expanded to the
    dates being run whose window holds it and whose file doesn't name it, so
    its eight copies are never shuffled for a join.  The result equals the
    union of :func:`reconcile_run` over those dates.
    """
    dates = run_dates.select(F.col("reference_date").alias("run_date")).distinct()
    i = internal_side(payments)
    p = processor_side(lines).join(
        F.broadcast(dates.withColumnRenamed("run_date", "p_reference_date")), "p_reference_date", "left_semi"
    )
    line_rows = p.join(
        i, (F.col("p_tid") == F.col("i_tid")) & in_window(F.col("p_reference_date"), F.col("created_date")), "left"
    ).withColumn("run_date", F.col("p_reference_date"))
    named = p.groupBy(F.col("p_tid").alias("d_tid")).agg(F.collect_set("p_reference_date").alias("d_dates"))
    window = F.sequence("created_date", F.date_add("created_date", WINDOW_DAYS))
    unpaired = (
        i.join(named, F.col("i_tid") == F.col("d_tid"), "left")
        .withColumn("run_date", F.explode(F.array_except(window, F.coalesce("d_dates", F.array().cast("array<date>")))))
        .join(F.broadcast(dates), "run_date", "left_semi")
    )
    empty_line = [F.lit(None).cast(f.dataType).alias(f.name) for f in p.schema.fields]
    joined = line_rows.unionByName(unpaired.select(*empty_line, *i.columns, "run_date"))
    return _result_columns(classify(joined), F.col("run_date")).select(*RUN_RESULT_COLUMNS)
