"""Approximate aggregates: cheap at any volume, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import month_of
from paytally.plans.context import Inputs

# Apache DataSketches HLL with 2^14 slots (about 0.8% relative error, a few
# KB of state per group).  Small groups stay in the sketch's coupon list and
# set modes, which keep 26-bit hash coupons and are practically exact; the
# sketches are mergeable, so daily sketches can be stored and unioned.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_payments(inputs: Inputs) -> DataFrame:
    """Estimated distinct payments per date and currency, with exact line counts."""
    return inputs.lines.groupBy("reference_date", "currency").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", HLL_LG_K)).cast("double").alias("distinct_payments"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_amount_quantiles(inputs: Inputs) -> DataFrame:
    """Approximate p50, p90 and p99 of settled amounts per currency and month."""
    s = inputs.lines.filter(F.col("status") == "SETTLED")
    q = s.groupBy("currency", month_of("reference_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "currency",
        "month",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_heavy_merchants(inputs: Inputs, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of all settlement lines.

    One aggregation pass with map-side combining gives exact per-merchant
    counts (well within the allowed error); the total is a scalar subquery.
    """
    lines = inputs.lines.select(F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("merchant_id"))
    total = inputs.lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("merchant_id", (F.col("n") / total).alias("share")).filter(F.col("share") >= min_share)
