"""Data products for operations, finance and merchant management.

Every mart is an aggregation over the ledger or the typed inputs.  Money is
summed as exact decimals per currency; rates are doubles rounded to six
places.  Aggregations combine map-side before they shuffle, so a merchant
holding a large share of all rows never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import month_of, safe_rate
from paytally.plans.context import Inputs
from paytally.schemas import (
    MATCHED,
    MISMATCHED,
    MONEY_SUM,
    UNRECONCILED_INTERNAL,
    UNRECONCILED_PROCESSOR,
    WINDOW_DAYS,
)


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _cat(name: str) -> Column:
    return F.count_if(F.col("category") == name)


# --------------------------------------------------------------------------
# Operations
# --------------------------------------------------------------------------


def daily_health(ledger: DataFrame) -> DataFrame:
    """Per business date: rows per category, open items, match and discrepancy rate."""
    agg = ledger.groupBy("reference_date").agg(
        F.count(F.lit(1)).alias("total"),
        _cat(MATCHED).alias("matched"),
        _cat(MISMATCHED).alias("mismatched"),
        _cat(UNRECONCILED_PROCESSOR).alias("unreconciled_processor"),
        _cat(UNRECONCILED_INTERNAL).alias("unreconciled_internal"),
        F.count_if((F.col("category") == UNRECONCILED_INTERNAL) & F.col("is_open")).alias("open_internal"),
    )
    return agg.select(
        "reference_date",
        "total",
        "matched",
        "mismatched",
        "unreconciled_processor",
        "unreconciled_internal",
        "open_internal",
        safe_rate(F.col("matched"), F.col("total")).alias("match_rate"),
        safe_rate(F.col("total") - F.col("matched"), F.col("total")).alias("discrepancy_rate"),
    )


def ops_daily_health(inputs: Inputs) -> DataFrame:
    return daily_health(inputs.ledger)


def _by_calendar(lo: int, hi: int) -> Window:
    # One row per date: the window runs over the calendar, so missing days
    # never shift it.  The frame holds at most (hi - lo + 1) rows.
    return Window.orderBy(F.unix_date("reference_date")).rangeBetween(lo, hi)


def ops_discrepancy_trend(inputs: Inputs, days: int = 7) -> DataFrame:
    """Trailing ``days`` discrepancy rate against the ``days`` before it."""
    h = daily_health(inputs.ledger).select(
        "reference_date", (F.col("total") - F.col("matched")).alias("bad"), "total"
    )
    cur, prev = _by_calendar(-(days - 1), 0), _by_calendar(-(2 * days - 1), -days)
    t = h.select(
        "reference_date",
        F.sum("bad").over(cur).alias("bad_7"),
        F.sum("total").over(cur).alias("total_7"),
        F.sum("bad").over(prev).alias("bad_p"),
        F.sum("total").over(prev).alias("total_p"),
    )
    rate = safe_rate(F.col("bad_7"), F.col("total_7"))
    prev_rate = safe_rate(F.col("bad_p"), F.col("total_p"))
    change = F.round(rate - prev_rate, 6)
    return t.select(
        "reference_date",
        rate.alias("rate_7d"),
        prev_rate.alias("prev_rate_7d"),
        change.alias("change"),
        (change > 0).alias("rising"),
    )


def discrepancy_rate_anomalies(inputs: Inputs, lookback: int = 28, min_dates: int = 7, z_max: float = 3.0) -> DataFrame:
    """Dates whose discrepancy rate is more than ``z_max`` deviations above the last ``lookback`` days."""
    h = daily_health(inputs.ledger).select("reference_date", "discrepancy_rate")
    w = _by_calendar(-lookback, -1)
    b = h.select(
        "reference_date",
        "discrepancy_rate",
        F.avg("discrepancy_rate").over(w).alias("mean"),
        F.stddev_pop("discrepancy_rate").over(w).alias("sd"),
        F.count("discrepancy_rate").over(w).alias("n"),
    )
    z = F.when((F.col("n") >= min_dates) & (F.col("sd") > 0), (F.col("discrepancy_rate") - F.col("mean")) / F.col("sd"))
    return (
        b.withColumn("z", z)
        .filter(F.col("z") > z_max)
        .select(
            "reference_date",
            "discrepancy_rate",
            F.round("mean", 6).alias("baseline_mean"),
            F.round("sd", 6).alias("baseline_sd"),
            F.round("z", 3).alias("z"),
        )
    )


def ops_top_mismatches(inputs: Inputs, k: int = 5) -> DataFrame:
    """The ``k`` largest mismatches per date and currency.

    ``row_number() <= k`` is planned as a window group limit: each task keeps
    its local top ``k`` per group before the shuffle.
    """
    mm = inputs.ledger.filter(F.col("category") == MISMATCHED)
    w = Window.partitionBy("reference_date", "currency").orderBy(
        F.col("difference").desc(), F.col("transaction_id").asc(), F.col("processor_reference").asc()
    )
    return (
        mm.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "reference_date",
            "currency",
            F.col("rank").cast("int").alias("rank"),
            "transaction_id",
            "processor_reference",
            "merchant_id",
            "difference",
            "signed_difference",
        )
    )


def _age_bucket(days: Column) -> Column:
    return (
        F.when(days <= 2, F.lit("0-2"))
        .when(days <= 7, F.lit("3-7"))
        .when(days <= 15, F.lit("8-15"))
        .otherwise(F.lit("16+"))
    )


def ops_unreconciled_aging(inputs: Inputs, as_of: dt.date | None = None) -> DataFrame:
    """Open unreconciled items by side, currency and age bucket."""
    led = inputs.ledger
    ref = F.lit(as_of) if as_of is not None else led.select(F.max("reference_date")).scalar()
    un = led.filter(
        F.col("category").isin(UNRECONCILED_PROCESSOR, UNRECONCILED_INTERNAL) & (F.col("reference_date") <= ref)
    )
    side = F.when(F.col("category") == UNRECONCILED_PROCESSOR, F.lit("PROCESSOR")).otherwise(F.lit("INTERNAL"))
    amount = F.when(F.col("category") == UNRECONCILED_PROCESSOR, F.col("processor_amount")).otherwise(
        F.col("internal_amount")
    )
    return (
        un.select(side.alias("side"), "currency", _age_bucket(F.datediff(ref, "reference_date")).alias("bucket"), amount.alias("amount"))
        .groupBy("side", "currency", "bucket")
        .agg(F.count(F.lit(1)).alias("items"), _money_sum(F.col("amount")).alias("amount"))
    )


def rounding_noise_profile(inputs: Inputs) -> DataFrame:
    """Paired rows per date and currency by exact difference: 0, one cent, more."""
    paired = inputs.ledger.filter(F.col("difference").isNotNull())
    d = F.col("difference")
    return paired.groupBy("reference_date", "currency").agg(
        F.count_if(d == 0).alias("exact_pairs"),
        F.count_if(d == F.lit("0.01").cast("decimal(18,2)")).alias("one_cent_pairs"),
        F.count_if(d > F.lit("0.01").cast("decimal(18,2)")).alias("over_cent_pairs"),
        F.count_if((d == F.lit("0.01").cast("decimal(18,2)")) & (F.col("signed_difference") > 0)).alias(
            "one_cent_up"
        ),
    )


def nearest_rank_percentiles(
    df: DataFrame, group: str, value_key: Column, value: Column, pcts: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    Values are first counted per ``(group, value_key)`` (combined map-side), so
    the per-group window sorts distinct values only; their number is bounded
    by the value domain, not by the row count.  A percentile ``p`` is the
    smallest value whose cumulative count reaches ``p`` percent of the
    group's values, compared in integers.
    """
    counted = df.groupBy(group, value_key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"), F.max(value).alias("_v"))
    w = Window.partitionBy(group).orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    aggs = [F.first("_n").alias("n"), F.max("_v").alias("max_value")]
    for name, p in pcts.items():
        aggs.append(F.min_by("_v", F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col("_k"))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def settlement_lag_profile(inputs: Inputs) -> DataFrame:
    """Per date: creation-to-settlement hours of paired SETTLED rows, nearest-rank percentiles."""
    paired = inputs.ledger.filter(
        F.col("internal_amount").isNotNull()
        & F.col("processor_amount").isNotNull()
        & (F.col("processor_status") == "SETTLED")
    )
    micros = F.unix_micros("settled_at") - F.unix_micros("created_at")
    hours = micros / F.lit(3.6e9)
    p = nearest_rank_percentiles(paired, "reference_date", micros, hours, {"p50": 50, "p90": 90, "p99": 99})
    return p.select(
        "reference_date",
        F.col("n").cast("bigint").alias("pairs"),
        F.col("p50").alias("p50_hours"),
        F.col("p90").alias("p90_hours"),
        F.col("p99").alias("p99_hours"),
        F.col("max_value").alias("max_lag_hours"),
    )


def daily_open_items(inputs: Inputs) -> DataFrame:
    """Per date and currency: internal payments still awaiting settlement.

    A payment created on ``c`` is open on each date ``D`` from ``c`` until
    ``c + 7`` or until the day before its first file line dated on or after
    ``c``, whichever comes first.  Instead of expanding payments into dates,
    each contributes +1 on its first open date and -1 after its last; a
    running sum over the (bounded) calendar per currency gives the open count.
    """
    pay = inputs.payments.select(
        "transaction_id", "currency", "amount", F.to_date("created_at").alias("c")
    )
    # File dates per payment key, combined map-side: a key with millions of
    # lines arrives as one bounded set of dates.
    dates = inputs.lines.groupBy(F.col("transaction_id").alias("l_tid")).agg(F.collect_set("reference_date").alias("l_dates"))
    first_line = pay.join(dates, F.col("transaction_id") == F.col("l_tid"), "left").select(
        "transaction_id",
        "currency",
        "amount",
        "c",
        F.array_min(F.filter(F.coalesce("l_dates", F.array().cast("array<date>")), lambda d: d >= F.col("c"))).alias(
            "first_line"
        ),
    )
    end = F.least(F.date_add("c", WINDOW_DAYS + 1), F.coalesce("first_line", F.date_add("c", WINDOW_DAYS + 1)))
    iv = first_line.select("currency", "amount", "c", end.alias("end")).filter(F.col("end") > F.col("c"))
    events = (
        iv.select("currency", F.col("c").alias("d"), F.lit(1).alias("dn"), F.col("amount").alias("da"), F.lit(0).alias("exp"))
        .unionByName(iv.select("currency", F.col("end").alias("d"), F.lit(-1).alias("dn"), (-F.col("amount")).alias("da"), F.lit(0).alias("exp")))
        .unionByName(
            iv.filter(F.col("end") == F.date_add("c", WINDOW_DAYS + 1)).select(
                "currency", F.date_add("c", WINDOW_DAYS).alias("d"), F.lit(0).alias("dn"), F.lit(0).cast("decimal(18,2)").alias("da"), F.lit(1).alias("exp")
            )
        )
        .groupBy("currency", "d")
        .agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"), F.sum("exp").alias("exp"))
    )
    lo, hi = inputs.first_file_date, inputs.as_of_date
    # One calendar per currency, from its first event (or the first file
    # date) to the last file date: bounded by the number of days.
    grid = events.groupBy("currency").agg(F.min("d").alias("e_lo")).select(
        "currency", F.explode(F.sequence(F.least("e_lo", lo), hi)).alias("d")
    )
    w = Window.partitionBy("currency").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = grid.join(events, ["currency", "d"], "left").select(
        "currency",
        "d",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).alias("open_items"),
        F.sum(F.coalesce("da", F.lit(0))).over(w).alias("open_amount"),
        F.coalesce("exp", F.lit(0)).alias("expiring"),
    )
    return run.filter((F.col("d") >= lo) & (F.col("open_items") > 0)).select(
        F.col("d").alias("as_of_date"),
        "currency",
        F.col("open_items").cast("bigint").alias("open_items"),
        F.col("open_amount").cast(MONEY_SUM).alias("open_amount"),
        F.col("expiring").cast("bigint").alias("expiring"),
    )


def daily_run_summary(run_rows: DataFrame) -> DataFrame:
    """Per literal daily run: rows and exact amounts by currency and category."""
    return run_rows.groupBy("reference_date", "currency", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        _money_sum(F.col("internal_amount")).alias("internal_amount"),
        _money_sum(F.col("processor_amount")).alias("processor_amount"),
        _money_sum(F.col("difference")).alias("absolute_difference"),
    )


# --------------------------------------------------------------------------
# Finance
# --------------------------------------------------------------------------


def cfo_daily_volume(inputs: Inputs) -> DataFrame:
    """Per day and currency: internal completed volume beside processor settled, reversed, net."""
    internal = (
        inputs.payments.filter(F.col("status") == "COMPLETED")
        .groupBy(F.to_date("created_at").alias("day"), "currency")
        .agg(F.count(F.lit(1)).alias("transacted_count"), _money_sum(F.col("amount")).alias("transacted_amount"))
    )
    settled = F.col("status") == "SETTLED"
    reversed_ = F.col("status") == "REVERSED"
    proc = inputs.lines.groupBy(F.col("reference_date").alias("day"), "currency").agg(
        F.count_if(settled).alias("settled_count"),
        _money_sum(F.when(settled, F.col("amount"))).alias("settled_amount"),
        F.count_if(reversed_).alias("reversed_count"),
        _money_sum(F.when(reversed_, F.col("amount"))).alias("reversed_amount"),
    )
    j = internal.join(proc, ["day", "currency"], "full_outer")
    z = F.lit(0).cast(MONEY_SUM)
    return j.select(
        "day",
        "currency",
        F.coalesce("transacted_count", F.lit(0)).cast("bigint").alias("transacted_count"),
        F.coalesce("transacted_amount", z).alias("transacted_amount"),
        F.coalesce("settled_count", F.lit(0)).cast("bigint").alias("settled_count"),
        F.coalesce("settled_amount", z).alias("settled_amount"),
        F.coalesce("reversed_count", F.lit(0)).cast("bigint").alias("reversed_count"),
        F.coalesce("reversed_amount", z).alias("reversed_amount"),
        (F.coalesce("settled_amount", z) - F.coalesce("reversed_amount", z)).cast(MONEY_SUM).alias("net_amount"),
    )


def cfo_monthly_close(inputs: Inputs) -> DataFrame:
    """Month-end close per currency, with the gap between settled and transacted."""
    d = cfo_daily_volume(inputs)
    m = d.groupBy(month_of("day").alias("month"), "currency").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("transacted_amount", "settled_amount", "reversed_amount", "net_amount")]
    )
    return m.withColumn("gap", (F.col("settled_amount") - F.col("transacted_amount")).cast(MONEY_SUM))


def cfo_volume_rollup(inputs: Inputs) -> DataFrame:
    """Settled volume per currency by month, industry and merchant, with subtotals.

    ``rollup`` computes every level in one aggregation (Spark expands each row
    once per grouping set before the partial aggregate).  The grand total
    across currencies is left out: amounts of different currencies never mix.
    """
    lines = inputs.lines.filter(F.col("status") == "SETTLED").select(
        "currency",
        month_of("reference_date").alias("month"),
        F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("merchant_id"),
        "amount",
    )
    dim = inputs.merchants.select(F.col("merchant_id").alias("m_code"), "primary_cnae")
    rows = lines.join(dim, F.col("merchant_id") == F.col("m_code"), "left").select(
        "currency", "month", F.coalesce("primary_cnae", F.lit("UNKNOWN")).alias("cnae"), "merchant_id", "amount"
    )
    r = rows.rollup("currency", "month", "cnae", "merchant_id").agg(
        F.count(F.lit(1)).alias("settled_count"),
        F.sum("amount").cast(MONEY_SUM).alias("settled_amount"),
        (F.grouping("month") + F.grouping("cnae") + F.grouping("merchant_id")).cast("int").alias("level"),
        F.grouping("currency").alias("g_currency"),
    )
    return r.filter(F.col("g_currency") == 0).select(
        "currency", "month", "cnae", "merchant_id", "level", "settled_count", "settled_amount"
    )


def merchant_daily_volume(inputs: Inputs) -> DataFrame:
    """Per merchant, day and currency: settled, reversed and net processor amounts."""
    settled = F.col("status") == "SETTLED"
    reversed_ = F.col("status") == "REVERSED"
    g = inputs.lines.groupBy(
        F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("merchant_id"), "reference_date", "currency"
    ).agg(
        F.count_if(settled).alias("settled_count"),
        _money_sum(F.when(settled, F.col("amount"))).alias("settled_amount"),
        F.count_if(reversed_).alias("reversed_count"),
        _money_sum(F.when(reversed_, F.col("amount"))).alias("reversed_amount"),
    )
    return g.withColumn("net_amount", (F.col("settled_amount") - F.col("reversed_amount")).cast(MONEY_SUM))


def merchant_discrepancy_scorecard(inputs: Inputs) -> DataFrame:
    """Per merchant and month: ledger rows, discrepancies, rate and rank in the month.

    The rank window is partitioned by month over already aggregated rows, one
    per merchant, so its size is bounded by the merchant register.
    """
    g = inputs.ledger.groupBy(
        F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("merchant_id"), month_of("reference_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        _cat(MATCHED).alias("matched"),
        _cat(MISMATCHED).alias("mismatched"),
        F.count_if(F.col("category").isin(UNRECONCILED_PROCESSOR, UNRECONCILED_INTERNAL)).alias("unreconciled"),
    )
    dim = inputs.merchants.select(F.col("merchant_id").alias("m_code"), "trade_name")
    rate = safe_rate(F.col("rows") - F.col("matched"), F.col("rows"))
    scored = g.withColumn("discrepancy_rate", rate).join(dim, F.col("merchant_id") == F.col("m_code"), "left")
    w = Window.partitionBy("month").orderBy(F.col("discrepancy_rate").desc(), F.col("rows").desc())
    return scored.select(
        "merchant_id",
        "month",
        "trade_name",
        "rows",
        "mismatched",
        "unreconciled",
        "discrepancy_rate",
        F.dense_rank().over(w).cast("int").alias("rank_in_month"),
    )


# --------------------------------------------------------------------------
# Company-side volume
# --------------------------------------------------------------------------


def internal_daily_status_mix(inputs: Inputs) -> DataFrame:
    return inputs.payments.groupBy(F.to_date("created_at").alias("created_date"), "currency", "status").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum(F.col("amount")).alias("amount")
    )


def payment_method_mix(inputs: Inputs) -> DataFrame:
    return (
        inputs.payments.filter(F.col("status") == "COMPLETED")
        .groupBy(
            F.to_date("created_at").alias("created_date"),
            "currency",
            F.coalesce("payment_method", F.lit("UNSPECIFIED")).alias("method"),
        )
        .agg(F.count(F.lit(1)).alias("payments"), _money_sum(F.col("amount")).alias("amount"))
    )


def pending_payment_aging(inputs: Inputs, as_of: dt.datetime | None = None) -> DataFrame:
    """PENDING payments by currency and age bucket (hours since creation)."""
    ref = F.lit(as_of) if as_of is not None else inputs.txn_typed.select(F.max("_ts")).scalar()
    hours = F.floor((F.unix_micros(ref) - F.unix_micros("created_at")) / F.lit(3_600_000_000))
    bucket = (
        F.when(hours < 24, F.lit("0-24h"))
        .when(hours < 72, F.lit("24-72h"))
        .when(hours < 168, F.lit("3-7d"))
        .otherwise(F.lit("7d+"))
    )
    return (
        inputs.payments.filter(F.col("status") == "PENDING")
        .groupBy("currency", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("payments"), _money_sum(F.col("amount")).alias("amount"))
    )


def payment_lifecycle(inputs: Inputs) -> DataFrame:
    """One row per payment on either side, from one aggregation of the ledger.

    Every distinct valid line is one ledger row and every payment reaches at
    least one, so grouping the ledger by key sees both sides whole.
    """
    led = inputs.ledger
    has_line = F.col("processor_status").isNotNull()
    return led.groupBy("transaction_id").agg(
        F.max("created_at").alias("created_at"),
        F.max("internal_status").alias("internal_status"),
        F.max("internal_amount").alias("internal_amount"),
        F.min(F.when(F.col("processor_status") == "SETTLED", F.col("settled_at"))).alias("first_settled_at"),
        F.min(F.when(F.col("processor_status") == "REVERSED", F.col("settled_at"))).alias("reversed_at"),
        F.count_if(has_line).alias("lines"),
        F.array_join(F.array_sort(F.collect_set("category")), ",").alias("categories"),
    )


# --------------------------------------------------------------------------
# Further operations views
# --------------------------------------------------------------------------


def reversal_rate_by_date(inputs: Inputs) -> DataFrame:
    """Per business date and currency: share of file lines that are reversals.

    A burst of reversals, and above all of reversals for payments the company
    never recorded, is the first sign of processor-side trouble.
    """
    keys = inputs.payments.select(F.col("transaction_id").alias("k"), F.lit(True).alias("known"))
    lines = inputs.lines.join(keys, F.col("transaction_id") == F.col("k"), "left")
    rev = F.col("status") == "REVERSED"
    g = lines.groupBy("reference_date", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(rev).alias("reversals"),
        F.count_if(rev & F.col("known").isNull()).alias("orphan_reversals"),
    )
    return g.select(
        "reference_date",
        "currency",
        "lines",
        "reversals",
        "orphan_reversals",
        safe_rate(F.col("reversals"), F.col("lines")).alias("reversal_rate"),
        safe_rate(F.col("orphan_reversals"), F.col("lines")).alias("orphan_rate"),
    )


def merchant_settlement_latency(inputs: Inputs) -> DataFrame:
    """Per merchant and month: nearest-rank p50 and p90 hours from creation to settlement.

    Paired SETTLED ledger rows only.  Lags are counted per (merchant, month,
    lag) first, so even a merchant holding a third of all rows reaches the
    percentile window as one row per distinct lag value.
    """
    paired = inputs.ledger.filter(
        F.col("internal_amount").isNotNull()
        & F.col("processor_amount").isNotNull()
        & (F.col("processor_status") == "SETTLED")
    ).withColumn(
        "grp",
        F.struct(F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("merchant_id"), month_of("reference_date").alias("month")),
    )
    micros = F.unix_micros("settled_at") - F.unix_micros("created_at")
    p = nearest_rank_percentiles(paired, "grp", micros, micros / F.lit(3.6e9), {"p50": 50, "p90": 90})
    return p.select(
        F.col("grp.merchant_id").alias("merchant_id"),
        F.col("grp.month").alias("month"),
        F.col("n").cast("bigint").alias("pairs"),
        F.col("p50").alias("p50_hours"),
        F.col("p90").alias("p90_hours"),
        F.col("max_value").alias("max_lag_hours"),
    )


def currency_gap_trend(inputs: Inputs, days: int = 7) -> DataFrame:
    """Per currency and day: trailing ``days`` processor net volume against internal completed volume.

    The window runs over the calendar per currency (rows are daily totals,
    bounded by the number of days), so a missing day shifts nothing.
    """
    d = cfo_daily_volume(inputs).select("day", "currency", "transacted_amount", "net_amount")
    w = Window.partitionBy("currency").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    t = d.select(
        "day",
        "currency",
        F.sum("transacted_amount").over(w).cast(MONEY_SUM).alias("transacted_7d"),
        F.sum("net_amount").over(w).cast(MONEY_SUM).alias("net_7d"),
    )
    return t.withColumn("gap_7d", (F.col("net_7d") - F.col("transacted_7d")).cast(MONEY_SUM)).withColumn(
        "gap_ratio", safe_rate(F.col("gap_7d"), F.col("transacted_7d"))
    )
