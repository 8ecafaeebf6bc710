"""Generated test data at scale keeps the production feeds' invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paytally.plans import profiles, runs, synth
from paytally.plans.context import Inputs
from paytally.schemas import RAW_SCHEMAS

N = 5000


@pytest.fixture(scope="module")
def payments(spark):
    keys = spark.range(N).select(F.col("id").alias("key"))
    return synth.synth_payments(keys, days=20, merchants=50, seed=123, start_date=dt.date(2025, 3, 1))


def _write(spark, folder, txns, lines, merchants):
    txns = txns.withColumn("payment_method", F.col("payment_method"))
    for name, df in (("txn_log_v1", txns.filter("batch = 1").drop("batch")), ("txn_log_v2", txns.filter("batch = 2").drop("batch")),
                     ("settlement_lines", lines), ("merchant_log", merchants)):
        df.to(RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    for name in ("recon_runs", "recon_results"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return Inputs(spark, folder)


def test_category_mix_and_schema_drift(spark, payments):
    mix = {r["category"]: r["count"] / N for r in payments.groupBy("category").count().collect()}
    assert 0.78 <= mix["MATCHED"] <= 0.92
    assert all(0.01 <= mix[c] <= 0.10 for c in ("MISMATCHED", "UNRECONCILED_PROCESSOR", "UNRECONCILED_INTERNAL"))
    txns = synth.synth_transaction_batches(payments, dt.datetime(2025, 3, 15), seed=123)
    per_batch = {r["batch"]: r["m"] for r in txns.groupBy("batch").agg(F.count("payment_method").alias("m")).collect()}
    assert per_batch[1] == 0 and per_batch[2] > 0
    amounts = payments.agg(F.min("amount"), F.max("amount")).first()
    assert float(amounts[0]) >= 0.5 and float(amounts[1]) <= 500000


def test_clean_mode_has_no_defects_and_dirty_mode_plants_them(spark, payments, tmp_path_factory):
    txns = synth.synth_transaction_batches(payments, dt.datetime(2025, 3, 15), seed=123)
    lines = synth.synth_settlements(payments, seed=123)
    merchants = synth.synth_merchants(spark.range(1, 51).selectExpr("id as key", "'Padaria Sol Ltda' as legal_name", "'Sol' as trade_name"), seed=123)
    clean_t, clean_l = synth.inject_dirty_data(txns.drop("batch"), lines, synth.DirtyRates.clean(), seed=123)
    clean = _write(spark, str(tmp_path_factory.mktemp("clean")), clean_t.withColumn("batch", F.when(F.col("payment_method").isNull(), 1).otherwise(2)), clean_l, merchants)
    prof = {r["measure"]: r["value"] for r in profiles.dirty_data_profile(clean).collect()}
    assert all(v == 0 for k, v in prof.items() if k != "duplicate_lines"), prof
    rates = synth.DirtyRates(replay=0.01, comma=0.01, null_merchant=0.01, orphan=0.01, missing_z=0.02, lower_case=0.01, late=0.01)
    dirty_t, dirty_l = synth.inject_dirty_data(txns.drop("batch"), lines, rates, seed=123)
    dirty = _write(spark, str(tmp_path_factory.mktemp("dirty")), dirty_t.withColumn("batch", F.lit(1)), dirty_l, merchants)
    prof = {r["measure"]: r["value"] for r in profiles.dirty_data_profile(dirty).collect()}
    assert prof["missing_z"] > 0 and prof["comma_decimal"] > 0 and prof["replayed_keys"] > 0
    assert dirty.lines.filter(F.col("processor_reference").startswith("PS-ORPHAN-")).count() > 0
    # Processor-only payments never have an internal row.
    proc_only = payments.filter(F.col("category") == "UNRECONCILED_PROCESSOR").select("transaction_id")
    assert proc_only.join(clean.payments, "transaction_id").count() == 0


def test_recorded_results_runs_and_determinism(spark, payments, tmp_path_factory):
    txns = synth.synth_transaction_batches(payments, dt.datetime(2025, 3, 15), seed=123)
    lines = synth.synth_settlements(payments, seed=123)
    merchants = synth.synth_merchants(spark.range(1, 51).selectExpr("id as key", "'Padaria Sol Ltda' as legal_name", "'Sol' as trade_name"), seed=123)
    inputs = _write(spark, str(tmp_path_factory.mktemp("rec")), txns, lines, merchants)
    results = synth.synth_recorded_results(inputs.payments, inputs.lines)
    assert results.count() == results.select("transaction_id").distinct().count()
    mix = {r["category"]: r["count"] for r in results.groupBy("category").count().collect()}
    assert mix["MATCHED"] / sum(mix.values()) > 0.75
    totals = inputs.lines.groupBy("reference_date").agg(F.sum("line_count").alias("file_lines"))
    cdc = runs.emit_run_cdc(totals)
    ops = {r["Op"]: r["count"] for r in cdc.groupBy("Op").count().collect()}
    assert ops["I"] == ops["U"] > 0
    keys = spark.range(2000).select(F.col("id").alias("key"))
    a = synth.synth_payments(keys, seed=7).repartition(5)
    b = synth.synth_payments(keys.repartition(3), seed=7)
    fa = profiles.fingerprint(a, ["transaction_id", "amount", "category"], []).first()["fingerprint"]
    fb = profiles.fingerprint(b, ["transaction_id", "amount", "category"], []).first()["fingerprint"]
    assert fa == fb
