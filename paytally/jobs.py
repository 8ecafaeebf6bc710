"""Runnable jobs: each takes a Spark session and the folder of raw sources.

These are the entry points a scheduler calls.
Each returns the job's result as a DataFrame; jobs that persist tables write
below the session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.plans import approx, audit, daily, exceptions, exports, ingest, investigations, marts, merchants
from paytally.plans import matching, nightly, profiles, publish, quality, recorded, runs, synth
from paytally.plans.context import CsvInputs, Inputs
from paytally.plans.feeds import FeedInputs, publish_feed_ledger
from paytally.plans.release import publish_release
from paytally.schemas import MERCHANT_LOG, SETTLEMENT_LINES, TXN_LOG
from paytally.session import new_store
from paytally.sources.tables import table_path
from paytally.streaming import cdc as cdc_streams
from paytally.streaming import settlements as line_streams
from paytally.streaming.replays import dedup_replays_stream
from paytally.streaming.sources import file_stream, run_available

# Parameters the daily jobs use when none are given.
DEFAULT_RUN_DATE = dt.date(2026, 3, 15)
DEFAULT_TOP_K = 5
HEALTH_FROM, HEALTH_TO = dt.date(2026, 3, 1), dt.date(2026, 4, 29)
HEALTH_AS_OF = dt.datetime(2026, 4, 30)


def _inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)


# -- ingest ---------------------------------------------------------------


def internal_payments_ingest(spark, base_dir):
    """Typed current-state payments, written by creation date with their quarantine."""
    return publish.publish_payments(_inputs(spark, base_dir), new_store(spark, "payments"))


def internal_quarantine(spark, base_dir):
    return ingest.internal_quarantine(_inputs(spark, base_dir))


def txn_batches_union(spark, base_dir):
    return ingest.txn_batches_union(_inputs(spark, base_dir))


def replayed_inserts(spark, base_dir):
    return ingest.replayed_inserts(_inputs(spark, base_dir))


def settlement_file_ingest(spark, base_dir):
    """Typed file lines, written by business date, rejected lines kept apart."""
    return publish.publish_lines(_inputs(spark, base_dir), new_store(spark, "lines"))


def settlement_quarantine(spark, base_dir):
    return ingest.settlement_quarantine(_inputs(spark, base_dir))


def latest_day_extract(spark, base_dir):
    return ingest.latest_day_extract(_inputs(spark, base_dir))


def merchant_dimension_build(spark, base_dir):
    return publish.publish_merchant_dimension(_inputs(spark, base_dir), new_store(spark, "merchants"))


def merchant_history(spark, base_dir):
    return merchants.merchant_history_versions(_inputs(spark, base_dir))


def run_log_current(spark, base_dir):
    return _inputs(spark, base_dir).runs_current


def run_history(spark, base_dir):
    return runs.run_history(_inputs(spark, base_dir))


def recorded_results_current(spark, base_dir):
    return recorded.recorded_current(_inputs(spark, base_dir))


# -- reconciliation ---------------------------------------------------------


def reconciliation_ledger(spark, base_dir):
    """The all-dates ledger, written by business date."""
    return publish.publish_ledger(_inputs(spark, base_dir), new_store(spark, "ledger"))


def daily_reconciliation_run(spark, base_dir, reference_date: dt.date = DEFAULT_RUN_DATE):
    inputs = _inputs(spark, base_dir)
    store = daily.RunStore(spark, new_store(spark, "daily-run"))
    return daily.run_daily(inputs, reference_date, store)


def reconciliation_backfill(spark, base_dir, date_from: dt.date | None = None, date_to: dt.date | None = None):
    inputs = _inputs(spark, base_dir)
    dates = daily.run_dates(inputs)
    store = daily.RunStore(spark, new_store(spark, "backfill"))
    return daily.backfill(inputs, date_from or dates[0], date_to or dates[-1], store)


def ledger_incremental_refresh(spark, base_dir):
    """Refresh a fresh ledger store once per dated file, in date order."""
    inputs = _inputs(spark, base_dir)
    store = daily.RunStore(spark, new_store(spark, "ledger-refresh"))
    payments, lines = daily.stage_typed_inputs(inputs, store)
    as_of = lines.select(F.max("reference_date")).first()[0]
    for d in daily.run_dates(inputs):
        daily.refresh_ledger(inputs, d, store, payments, lines, as_of)
    return daily.read_ledger(spark, store).select(
        "reference_date", "transaction_id", "processor_reference", "category", "internal_amount", "processor_amount", "is_open"
    )


def rerun_diff(spark, base_dir, reference_date: dt.date = DEFAULT_RUN_DATE):
    """Run one date twice into one store and list the rows that differ."""
    inputs = _inputs(spark, base_dir)
    store = daily.RunStore(spark, new_store(spark, "rerun"))
    before = daily.run_daily(inputs, reference_date, store).checkpoint()
    after = daily.run_daily(inputs, reference_date, store)
    return daily.rerun_diff(before, after)


def daily_run_summary(spark, base_dir):
    return marts.daily_run_summary(reconciliation_backfill(spark, base_dir))


# -- recorded verdicts and exceptions -------------------------------------


def misfiled_processor_results(spark, base_dir):
    return recorded.misfiled_processor_results(_inputs(spark, base_dir))


def reconciliation_fact_publish(spark, base_dir):
    return publish.publish_fact(_inputs(spark, base_dir), new_store(spark, "fact"))


def recorded_results_audit(spark, base_dir):
    return recorded.recorded_results_audit(_inputs(spark, base_dir))


def category_distribution(spark, base_dir):
    return recorded.category_distribution(_inputs(spark, base_dir))


def late_settlements(spark, base_dir):
    return exceptions.late_settlements(_inputs(spark, base_dir))


def orphan_reversals(spark, base_dir):
    return exceptions.orphan_reversals(_inputs(spark, base_dir))


def failed_payments_settled(spark, base_dir):
    return exceptions.failed_payments_settled(_inputs(spark, base_dir))


def side_attribute_conflicts(spark, base_dir):
    return exceptions.side_attribute_conflicts(_inputs(spark, base_dir))


def null_merchant_recovery(spark, base_dir):
    return exceptions.null_merchant_recovery(_inputs(spark, base_dir))


def reversal_pairs(spark, base_dir):
    return exceptions.reversal_pairs(_inputs(spark, base_dir))


def duplicate_file_lines(spark, base_dir):
    return exceptions.duplicate_file_lines(_inputs(spark, base_dir))


def misdated_file_lines(spark, base_dir):
    return exceptions.misdated_file_lines(_inputs(spark, base_dir))


def unknown_merchant_payments(spark, base_dir):
    return merchants.unknown_merchant_payments(_inputs(spark, base_dir))


def merchant_as_of_join(spark, base_dir):
    return merchants.merchant_as_of(_inputs(spark, base_dir))


def industry_discrepancy_rollup(spark, base_dir):
    return merchants.industry_discrepancy_rollup(_inputs(spark, base_dir))


# -- runs ---------------------------------------------------------------------


def ops_run_health(
    spark, base_dir, date_from: dt.date = HEALTH_FROM, date_to: dt.date = HEALTH_TO, as_of: dt.datetime = HEALTH_AS_OF
):
    return runs.ops_run_health(_inputs(spark, base_dir), date_from, date_to, as_of)


def run_file_totals(spark, base_dir):
    return runs.run_file_totals(_inputs(spark, base_dir))


def run_control_totals(spark, base_dir):
    return runs.run_control_totals(_inputs(spark, base_dir))


def emit_run_cdc(spark, base_dir):
    return runs.emit_run_cdc(runs.run_file_totals(_inputs(spark, base_dir)))


# -- marts ----------------------------------------------------------------


def ops_daily_health(spark, base_dir):
    return publish.publish_daily_health(_inputs(spark, base_dir), new_store(spark, "ops-health"))


def ops_discrepancy_trend(spark, base_dir):
    return marts.ops_discrepancy_trend(_inputs(spark, base_dir))


def discrepancy_rate_anomalies(spark, base_dir):
    return marts.discrepancy_rate_anomalies(_inputs(spark, base_dir))


def ops_top_mismatches(spark, base_dir, k: int = DEFAULT_TOP_K):
    return marts.ops_top_mismatches(_inputs(spark, base_dir), k)


def ops_unreconciled_aging(spark, base_dir):
    return marts.ops_unreconciled_aging(_inputs(spark, base_dir))


def rounding_noise_profile(spark, base_dir):
    return marts.rounding_noise_profile(_inputs(spark, base_dir))


def settlement_lag_profile(spark, base_dir):
    return marts.settlement_lag_profile(_inputs(spark, base_dir))


def daily_open_items(spark, base_dir):
    return marts.daily_open_items(_inputs(spark, base_dir))


def cfo_daily_volume(spark, base_dir):
    return publish.publish_cfo_daily_volume(_inputs(spark, base_dir), new_store(spark, "cfo-daily"))


def cfo_monthly_close(spark, base_dir):
    return marts.cfo_monthly_close(_inputs(spark, base_dir))


def cfo_volume_rollup(spark, base_dir):
    return marts.cfo_volume_rollup(_inputs(spark, base_dir))


def merchant_daily_volume(spark, base_dir):
    return marts.merchant_daily_volume(_inputs(spark, base_dir))


def merchant_discrepancy_scorecard(spark, base_dir):
    return marts.merchant_discrepancy_scorecard(_inputs(spark, base_dir))


def internal_daily_status_mix(spark, base_dir):
    return marts.internal_daily_status_mix(_inputs(spark, base_dir))


def payment_method_mix(spark, base_dir):
    return marts.payment_method_mix(_inputs(spark, base_dir))


def pending_payment_aging(spark, base_dir):
    return marts.pending_payment_aging(_inputs(spark, base_dir))


def payment_lifecycle(spark, base_dir):
    return marts.payment_lifecycle(_inputs(spark, base_dir))


# -- approximate ------------------------------------------------------------


def approx_daily_distinct_payments(spark, base_dir):
    return approx.approx_daily_distinct_payments(_inputs(spark, base_dir))


def approx_amount_quantiles(spark, base_dir):
    return approx.approx_amount_quantiles(_inputs(spark, base_dir))


def approx_heavy_merchants(spark, base_dir):
    return approx.approx_heavy_merchants(_inputs(spark, base_dir))


# -- profiles, quality, compliance -----------------------------------------------


def table_row_counts(spark, base_dir):
    return profiles.table_row_counts(_inputs(spark, base_dir))


def dirty_data_profile(spark, base_dir):
    return profiles.dirty_data_profile(_inputs(spark, base_dir))


def cdc_op_balance(spark, base_dir):
    return profiles.cdc_op_balance(_inputs(spark, base_dir))


def cdc_extract_lag(spark, base_dir):
    return profiles.cdc_extract_lag(_inputs(spark, base_dir))


def settlement_file_manifest(spark, base_dir):
    return profiles.settlement_file_manifest(_inputs(spark, base_dir))


def dataset_fingerprint(spark, base_dir):
    return profiles.dataset_fingerprint(_inputs(spark, base_dir))


def quality_gate(spark, base_dir):
    """Evaluate the checks and store this run's verdicts; publication is a caller's step."""
    return quality.record_gate(_inputs(spark, base_dir), new_store(spark, "quality-checks")).drop("checked_at")


def compliance_audit_trail(spark, base_dir):
    """Append the audit events to a trail and read it back with sequence numbers."""
    path, inputs = new_store(spark, "audit-trail"), _inputs(spark, base_dir)
    publish.append_audit_events(inputs, path)
    return publish.read_audit_trail(inputs, path)


def payment_status_history(spark, base_dir):
    return audit.payment_status_history(_inputs(spark, base_dir))


# -- files ----------------------------------------------------------------------


def settlement_csv_export(spark, base_dir):
    return exports.settlement_csv_export(_inputs(spark, base_dir))


# -- test data at scale ------------------------------------------------------------


def _merchant_keys(inputs: Inputs) -> DataFrame:
    return inputs.raw("merchant_log").select(F.col("id").alias("key")).distinct()


def synth_merchants(spark, base_dir):
    """A synthetic register with one merchant per row id of the real register, under a name found there."""
    log = _inputs(spark, base_dir).raw("merchant_log")
    return synth.synth_merchants(log.groupBy(F.col("id").alias("key")).agg(*(F.min(c).alias(c) for c in ("legal_name", "trade_name"))))


def synth_payments(spark, base_dir, per_merchant: int = 100):
    """``per_merchant`` synthetic payments for every merchant of the register."""
    inputs = _inputs(spark, base_dir)
    keys = _merchant_keys(inputs).select(
        "key", F.explode(F.sequence(F.lit(0), F.lit(per_merchant - 1))).alias("k")
    ).select((F.col("key") * F.lit(per_merchant) + F.col("k")).alias("key"))
    n = inputs.raw("merchant_log").select(F.countDistinct("merchant_id")).scalar()
    return synth.synth_payments(keys, merchants=1).withColumn(
        "merchant_id", F.format_string(synth.MERCHANT_CODE_FORMAT, (F.col("key") % n + 1).cast("int"))
    )


def synth_transaction_batches(spark, base_dir):
    return synth.synth_transaction_batches(synth_payments(spark, base_dir), dt.datetime(2026, 3, 22))


def synth_settlements(spark, base_dir):
    return synth.synth_settlements(synth_payments(spark, base_dir))


def synth_recorded_results(spark, base_dir):
    inputs = _inputs(spark, base_dir)
    return synth.synth_recorded_results(inputs.payments, inputs.lines)


def inject_dirty_data(spark, base_dir):
    """Plant defects in the clean synthetic feeds; returns the dirty file lines."""
    txns = synth_transaction_batches(spark, base_dir).drop("batch")
    lines = synth_settlements(spark, base_dir)
    dirty_txns, dirty_lines = synth.inject_dirty_data(txns, lines, synth.DirtyRates(), seed=42)
    return dirty_lines.select(F.lit("settlement_lines").alias("table_name"), "*").unionByName(
        dirty_txns.select(
            F.lit("txn_log").alias("table_name"),
            F.lit(None).cast("string").alias("file_name"),
            "transaction_id",
            "merchant_id",
            F.col("amount").cast("string").alias("amount"),
            "currency",
            F.col("_timestamp").alias("settled_at"),
            F.col("id").cast("string").alias("processor_reference"),
            "status",
        )
    )


# -- streams ----------------------------------------------------------------
#
# Each stream job watches the raw table's file as a landing location, drains
# what is available (``availableNow``) and returns the table it maintains.


def _line_stream(spark, base_dir):
    return file_stream(spark, table_path(base_dir, "settlement_lines"), SETTLEMENT_LINES)


def _txn_stream(spark, base_dir):
    v1 = file_stream(spark, table_path(base_dir, "txn_log_v1"), TXN_LOG).withColumn("batch", F.lit(1))
    v2 = file_stream(spark, table_path(base_dir, "txn_log_v2"), TXN_LOG).withColumn("batch", F.lit(2))
    return v1.unionByName(v2)


def stream_settlement_ingest(spark, base_dir):
    root = new_store(spark, "stream-lines")
    store = line_streams.SettlementStore(spark, root)
    run_available(line_streams.stream_settlement_ingest(_line_stream(spark, base_dir), store, f"{root}/_checkpoint"))
    return store.read_lines()


def _reconcile_stream(spark, base_dir, with_health: bool):
    inputs = _inputs(spark, base_dir)
    root = new_store(spark, "stream-reconcile")
    lines = line_streams.SettlementStore(spark, f"{root}/landed")
    results = daily.RunStore(spark, f"{root}/runs")
    q = line_streams.stream_reconcile_arrivals(
        _line_stream(spark, base_dir), inputs.payments, lines, results, f"{root}/_checkpoint", with_health=with_health
    )
    run_available(q)
    return lines, results


def stream_reconcile_arrivals(spark, base_dir):
    _, results = _reconcile_stream(spark, base_dir, with_health=False)
    return results.read_results()


def stream_daily_health(spark, base_dir):
    lines, _ = _reconcile_stream(spark, base_dir, with_health=True)
    return lines.read_health()


def stream_cdc_upsert(spark, base_dir):
    root = new_store(spark, "stream-cdc")
    store = cdc_streams.UpsertStore(spark, root)
    run_available(cdc_streams.stream_cdc_upsert(_txn_stream(spark, base_dir), store, f"{root}/_checkpoint"))
    return cdc_streams.read_payments(store)


def stream_merchant_upsert(spark, base_dir):
    root = new_store(spark, "stream-merchants")
    store = cdc_streams.UpsertStore(spark, root)
    src = file_stream(spark, table_path(base_dir, "merchant_log"), MERCHANT_LOG)
    run_available(cdc_streams.stream_merchant_upsert(src, store, f"{root}/_checkpoint"))
    return cdc_streams.read_merchants(store)


def stream_dedup_replays(spark, base_dir):
    root = new_store(spark, "stream-replays")
    out = f"{root}/rows"
    q = (
        dedup_replays_stream(_txn_stream(spark, base_dir))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.schema("id long, transaction_id string, Op string, status string, _timestamp string").parquet(out)


def conform_processor_feed(feed: DataFrame, mapping: exports.FeedMapping) -> DataFrame:
    """Another processor's lines in the canonical columns, tagged with the processor."""
    return exports.conform_processor_feed(feed, mapping)


def multi_processor_ledger(spark, base_dir, feeds: list[tuple[DataFrame, exports.FeedMapping]], store: str | None = None):
    """Reconcile the feeds of several processors in one ledger, written with their rejected lines."""
    return publish_feed_ledger(FeedInputs(spark, base_dir, feeds), store or new_store(spark, "feed-ledger"))


# -- investigations and the nightly job -----------------------------------------


def unidentified_line_matches(spark, base_dir):
    return matching.unidentified_line_matches(_inputs(spark, base_dir))


def data_outage_trace(spark, base_dir):
    return investigations.data_outage_trace(_inputs(spark, base_dir))


def internal_volume_restatement(spark, base_dir):
    return investigations.internal_volume_restatement(_inputs(spark, base_dir))


def merchant_dispute_watchlist(spark, base_dir):
    return investigations.merchant_dispute_watchlist(_inputs(spark, base_dir))


def discrepancy_rise_drivers(spark, base_dir):
    return investigations.discrepancy_rise_drivers(_inputs(spark, base_dir))


def gated_daily_publication(spark, base_dir, csv_folder: str, store: str):
    """Publish the dates whose CSV file ties with its run into the lasting folder ``store``."""
    return nightly.publish_nightly(CsvInputs(spark, base_dir, csv_folder), store)


def release_ledger(inputs: Inputs, store: str, label: str, tables=None) -> str:
    """Release the ledger and its marts together into the lasting folder ``store``, unless an ERROR check fails."""
    return publish_release(inputs, store, label, tables)


# -- further operations views ------------------------------------------------


def reversal_rate_by_date(spark, base_dir):
    return marts.reversal_rate_by_date(_inputs(spark, base_dir))


def merchant_settlement_latency(spark, base_dir):
    return marts.merchant_settlement_latency(_inputs(spark, base_dir))


def currency_gap_trend(spark, base_dir):
    return marts.currency_gap_trend(_inputs(spark, base_dir))
