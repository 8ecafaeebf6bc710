"""Suggestions for file lines whose payment can't be told by its id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.reconcile import WINDOW_DAYS, in_window
from paytally.plans.context import Inputs

LINE = ["reference_date", "line_transaction_id", "processor_reference", "merchant_id", "currency", "processor_amount"]
KEYS = ["merchant_id", "currency", "cents", "period"]
ID_REASONS = ["NULL_TRANSACTION_ID", "BAD_TRANSACTION_ID"]


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _period(day: Column) -> Column:
    """Number of the stretch of days, as long as the matching window, that ``day`` lies in."""
    return F.floor(F.unix_date(day) / (WINDOW_DAYS + 1))


def _unidentified(inputs: Inputs) -> DataFrame:
    """Distinct lines without an internal payment of their id; ``start`` is what is left of a damaged id."""
    values = [F.col("transaction_id").alias("line_transaction_id"), *LINE[2:5], F.col("amount").alias("processor_amount")]
    unknown = inputs.lines.join(inputs.payments.select("transaction_id"), "transaction_id", "left_anti")
    damaged = inputs.lines_rejected.filter(F.size(F.array_except("reasons", F.array(*map(F.lit, ID_REASONS)))) == 0)
    return (
        unknown.select("reference_date", *values, F.lit(None).cast("string").alias("start"))
        .unionByName(damaged.select("reference_date", *values, F.col("transaction_id").alias("start")))
        .filter("merchant_id is not null")
        .distinct()
    )


def unidentified_line_matches(inputs: Inputs) -> DataFrame:
    """Lines with a missing, cut or unknown payment id, and the payments they may settle.

    A candidate is on no valid line, agrees in merchant and currency, differs by a cent at most and was
    created within the matching window; its id begins with what is left of the line's.  Returns each
    line that has candidates with their number, and the candidate itself if it is the only one.

    Lines meet payments on equal merchant, currency, cents and period, for each cent and period in
    reach.  Payments are counted per day first, so a common amount makes no pairs of rows; only damaged
    ids are compared with single payments.
    """
    payments = (
        inputs.payments.filter("merchant_id is not null")
        .join(inputs.lines.select("transaction_id").distinct(), "transaction_id", "left_anti")
        .select("transaction_id", "merchant_id", "currency", _cents(F.col("amount")).alias("cents"), F.to_date("created_at").alias("created_date"))
        .withColumn("period", _period(F.col("created_date")))
    )
    days = payments.groupBy(*KEYS, "created_date").agg(F.count(F.lit(1)).alias("n"), F.min("transaction_id").alias("transaction_id"))
    cents = _cents(F.col("processor_amount"))
    lines = (
        _unidentified(inputs)
        .withColumn("cents", F.explode(F.sequence(cents - 1, cents + 1)))
        .withColumn("period", F.explode(F.sequence(_period(F.date_sub("reference_date", WINDOW_DAYS)), _period(F.col("reference_date")))))
    )
    in_reach = in_window(F.col("reference_date"), F.col("created_date"))
    counted = lines.filter("start is null").join(days, KEYS).filter(in_reach)
    compared = lines.filter("start is not null").join(payments.withColumn("n", F.lit(1).cast("bigint")), KEYS)
    compared = compared.filter(in_reach & F.col("transaction_id").startswith(F.col("start")))
    return (
        counted.select(*LINE, "n", "transaction_id")
        .unionByName(compared.select(*LINE, "n", "transaction_id"))
        .groupBy(*LINE)
        .agg(F.sum("n").alias("candidates"), F.min("transaction_id").alias("only"))
        .select(*LINE, "candidates", F.when(F.col("candidates") == 1, F.col("only")).alias("suggested_transaction_id"))
    )
