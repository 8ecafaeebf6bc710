"""Investigations: where data stopped, what moved a rate, what changed since it was reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import merchant_code, month_of
from paytally.operators.cdc import cdc_current_state
from paytally.operators.validate import dated_lines
from paytally.plans.context import Inputs
from paytally.plans.ingest import CHANGE_TIEBREAK
from paytally.schemas import MATCHED, MISMATCHED, MONEY_SUM

UNKNOWN = "UNKNOWN"


def _rows_per(df: DataFrame, day: str | Column, name: str) -> DataFrame:
    day = F.col(day) if isinstance(day, str) else day
    return df.groupBy(day.alias("calendar_date")).agg(F.count(F.lit(1)).alias(name))


def data_outage_trace(inputs: Inputs) -> DataFrame:
    """Per calendar date, the first stage where data stopped: payments, file, run or verdicts.

    Covers every date from the first to the last that has a dated file or a
    run.  ``days_since_good`` counts from the latest date on which no stage
    was broken, and is null before the first such date.
    """
    files = _rows_per(dated_lines(inputs.settlement_lines), "reference_date", "file_lines")
    finals = inputs.runs_current.filter("is_final").select(
        F.col("reference_date").alias("calendar_date"), F.col("status").alias("run_status")
    )
    span = files.select("calendar_date").unionByName(finals.select("calendar_date")).agg(
        F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")
    )
    traced = (
        span.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
        .join(_rows_per(inputs.txn_valid, F.to_date("_ts"), "changes"), "calendar_date", "left")
        .join(files, "calendar_date", "left")
        .join(finals, "calendar_date", "left")
        .join(_rows_per(inputs.recorded_current, "reference_date", "verdicts"), "calendar_date", "left")
        .fillna(0, ["changes", "file_lines", "verdicts"])
    )
    broken = (
        F.when(F.col("changes") == 0, "PAYMENTS")
        .when(F.col("file_lines") == 0, "FILE")
        .when(~F.col("run_status").eqNullSafe("COMPLETED"), "RUN")
        .when(F.col("verdicts") == 0, "VERDICTS")
        .otherwise("NONE")
    )
    # One row per calendar date, so a single ordered window stays small.
    good = F.max(F.when(F.col("broken_stage") == "NONE", F.col("calendar_date"))).over(Window.orderBy("calendar_date"))
    return traced.withColumn("broken_stage", broken).select(
        "calendar_date",
        "changes",
        "file_lines",
        "run_status",
        "verdicts",
        "broken_stage",
        F.datediff("calendar_date", good).alias("days_since_good"),
    )


def _completed(payments: DataFrame, day: str | Column, name: str) -> DataFrame:
    day = F.col(day) if isinstance(day, str) else day
    return payments.filter("status = 'COMPLETED'").select(
        day.alias("day"), "currency", "transaction_id", F.struct("amount").alias(name)
    )


def payments_at_day_end(inputs: Inputs) -> DataFrame:
    """Payments of each creation date as the change log showed them when that date ended.

    The current-state rules run once over the changes known by then.  A row id
    is reduced only for the creation dates of its payment, of which there is
    nearly always one, so the work stays close to one pass over the log.
    """
    log = inputs.txn_valid.select(
        "id", "transaction_id", "Op", "_ts", "created_at", *[c for c in CHANGE_TIEBREAK if c != "transaction_id"]
    ).withColumn("created_date", F.to_date("created_at"))
    known = F.to_date("_ts") <= F.col("day")
    days = log.withColumn("day", F.col("created_date")).filter(known).select("transaction_id", "day").distinct()
    ids = log.select("transaction_id", "id").distinct()
    wanted = ids.join(days, "transaction_id").select("id", "day").distinct()
    current = cdc_current_state(log.join(wanted, "id").filter(known), ["day", "id"], tiebreak=CHANGE_TIEBREAK)
    # A replayed insert has a larger id; the lowest one holds the payment.
    kept = current.groupBy("day", "transaction_id").agg(
        F.min_by(F.struct("currency", "status", "amount", "created_date"), "id").alias("row")
    )
    return kept.select("day", "transaction_id", "row.*").filter("created_date = day")


def internal_volume_restatement(inputs: Inputs) -> DataFrame:
    """Per day and currency, completed volume as reported at day's end against today's, by cause.

    Added, removed and repriced amounts sum to the difference.
    """
    current = _completed(inputs.payments, F.to_date("created_at"), "now")
    reported = _completed(payments_at_day_end(inputs), "day", "then")
    sides = current.unionByName(reported, allowMissingColumns=True)
    both = sides.groupBy("day", "currency", "transaction_id").agg(
        F.max("now").getField("amount").alias("now"), F.max("then").getField("amount").alias("then")
    )

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast(MONEY_SUM)), F.lit(0)).cast(MONEY_SUM)

    now, then = F.col("now"), F.col("then")
    return both.groupBy("day", "currency").agg(
        F.count(then).alias("reported_count"),
        total(then).alias("reported_amount"),
        F.count(now).alias("current_count"),
        total(now).alias("current_amount"),
        total(F.when(then.isNull(), now)).alias("added_amount"),
        total(F.when(now.isNull(), then)).alias("removed_amount"),
        total(now - then).alias("repriced_amount"),
    )


def merchant_dispute_watchlist(inputs: Inputs) -> DataFrame:
    """Merchants whose monthly mismatches rose three months running, over recorded and archived verdicts.

    A month without mismatches counts 0, as long as any merchant has verdicts
    in that month or an earlier one.
    """
    day = F.when(F.col("reference_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("reference_date", "yyyy-MM-dd"))
    archived = (
        inputs.raw("results_archive")
        .select("id", "merchant_id", "category", day.alias("reference_date"))
        .filter("reference_date is not null")
        .dropDuplicates(["id"])
        .drop("id")
    )
    verdicts = inputs.recorded_current.select("merchant_id", "category", "reference_date").unionByName(archived)
    # Months as running numbers, so that "the month before" is a range of the window.
    monthly = (
        verdicts.filter("reference_date is not null")
        .groupBy(merchant_code("merchant_id").alias("merchant_id"), month_of("reference_date").alias("month"))
        .agg(F.count_if(F.col("category") == MISMATCHED).alias("mismatches"))
        .withColumn("number", F.year("month") * 12 + F.month("month"))
    )
    first = monthly.select(F.min("number")).scalar()
    months = Window.partitionBy("merchant_id").orderBy("number")

    def back(k: int) -> Column:
        return F.coalesce(F.sum("mismatches").over(months.rangeBetween(-k, -k)), F.lit(0))

    return (
        monthly.select("*", *[back(k).alias(f"back_{k}") for k in (1, 2, 3)])
        .filter("mismatches > back_1 and back_1 > back_2 and back_2 > back_3")
        .filter(F.col("number") - 3 >= first)
        .select("merchant_id", "month", "mismatches", F.col("back_3").alias("mismatches_before"))
    )


def _two_windows(daily: DataFrame, dates: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Daily counts summed over the ``days`` up to each date and over the ``days`` before those."""
    spread = daily.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))))
    spread = spread.withColumn("day", F.date_add("reference_date", F.col("back")))
    # One row per business date, so the broadcast stays small at any volume.
    spread = spread.join(F.broadcast(dates), "day", "left_semi")

    def total(column: str, recent: bool) -> Column:
        inside = F.col("back") < days if recent else F.col("back") >= days
        return F.coalesce(F.sum(F.when(inside, F.col(column))), F.lit(0))

    return spread.groupBy("day", *keys).agg(
        total("n", True).alias("rows_7d"),
        total("bad", True).alias("discrepancies_7d"),
        total("n", False).alias("prev_rows_7d"),
        total("bad", False).alias("prev_discrepancies_7d"),
    )


def discrepancy_rise_drivers(inputs: Inputs) -> DataFrame:
    """How much each merchant, industry, currency and payment method added to the week-on-week rate change.

    The contributions of one dimension sum to the change of the overall
    discrepancy rate of that date.  The ledger is counted per date and
    combination of values first; windows run over those counts.
    """
    methods = inputs.payments.select(F.col("transaction_id").alias("paid"), "payment_method")
    ledger = inputs.ledger.select("reference_date", "transaction_id", "merchant_id", "currency", "category", "created_at")
    # Only rows with an internal side have a creation time, and so a payment method.
    has_payment = (F.col("transaction_id") == F.col("paid")) & F.col("created_at").isNotNull()
    counts = (
        ledger.join(methods, has_payment, "left")
        .groupBy("reference_date", "merchant_id", "currency", "payment_method")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("category") != MATCHED).alias("bad"))
    )
    industries = inputs.merchants.select(F.col("merchant_id").alias("code"), "primary_cnae")
    counts = counts.join(industries, F.col("merchant_id") == F.col("code"), "left")
    columns = {"MERCHANT": "merchant_id", "INDUSTRY": "primary_cnae", "CURRENCY": "currency", "METHOD": "payment_method"}
    values = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.coalesce(c, F.lit(UNKNOWN)).alias("value")) for d, c in columns.items()]
    )
    daily = (
        counts.select("reference_date", "n", "bad", F.inline(values))
        .groupBy("reference_date", "dimension", "value")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    )
    dates = daily.select(F.col("reference_date").alias("day")).distinct()
    # Every ledger row has one currency value, so that dimension holds each row once.
    overall = _two_windows(daily.filter("dimension = 'CURRENCY'"), dates, [], 7).select(
        "day", F.col("rows_7d").alias("all_rows"), F.col("prev_rows_7d").alias("all_prev_rows")
    )
    share = F.try_divide(F.col("discrepancies_7d").cast("double"), F.col("all_rows").cast("double"))
    before = F.try_divide(F.col("prev_discrepancies_7d").cast("double"), F.col("all_prev_rows").cast("double"))
    return _two_windows(daily, dates, ["dimension", "value"], 7).join(F.broadcast(overall), "day").select(
        F.col("day").alias("reference_date"),
        "dimension",
        "value",
        "rows_7d",
        "discrepancies_7d",
        "prev_rows_7d",
        "prev_discrepancies_7d",
        (share - before).alias("contribution"),
    )
