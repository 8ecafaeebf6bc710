"""Approximate aggregates stay within their stated error bounds (checked against exact counts)."""

import pytest
from pyspark.sql import functions as F

from paytally.plans import approx
from paytally.plans.context import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, f"{data_dir}/sf0.01")


def test_distinct_payments_within_bounds(inputs):
    est = approx.approx_daily_distinct_payments(inputs)
    exact = inputs.lines.groupBy("reference_date", "currency").agg(
        F.countDistinct("transaction_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, ["reference_date", "currency"]).collect()
    assert rows
    for r in rows:
        bound = 0.02 if r["exact"] <= 1000 else 0.05
        assert abs(r["distinct_payments"] - r["exact"]) <= bound * r["exact"]
        assert r["lines"] == r["n"]


def test_amount_quantiles_rank_within_one_percent(inputs):
    q = approx.approx_amount_quantiles(inputs).collect()
    settled = inputs.lines.filter(F.col("status") == "SETTLED").select(
        "currency", F.trunc("reference_date", "month").alias("month"), F.col("amount").cast("double").alias("a")
    )
    for r in q:
        vals = sorted(x["a"] for x in settled.filter((F.col("currency") == r["currency"]) & (F.col("month") == r["month"])).collect())
        n = len(vals)
        assert n == r["n"]
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_merchants_cover_every_one_percent_merchant(inputs):
    heavy = {r["merchant_id"]: r["share"] for r in approx.approx_heavy_merchants(inputs).collect()}
    lines = inputs.lines.select(F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("m"))
    total = lines.count()
    exact = {r["m"]: r["n"] / total for r in lines.groupBy("m").agg(F.count(F.lit(1)).alias("n")).collect()}
    for m, share in exact.items():
        if share >= 0.01:
            assert m in heavy and abs(heavy[m] - share) <= 0.001
        if share < 0.005:
            assert m not in heavy
