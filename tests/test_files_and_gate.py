"""CSV files round trip; the quality gate stops publication; fingerprints ignore order."""

import pytest
from pyspark.sql import functions as F

from paytally.plans import ingest, profiles, quality
from paytally.plans.context import Inputs
from paytally.sources.csv_files import scan_settlement_csv
from paytally.sources.tables import scan_table
from tests.oracle import rows_of
from tests.tables import line, txn, write_tables


@pytest.fixture()
def inputs(spark, data_dir):
    return Inputs(spark, f"{data_dir}/sf0.001")


def _ms(df, cols=None):
    cols = cols or df.columns
    return sorted(rows_of(df, cols), key=repr)


def test_csv_reader_binds_by_header_name(spark, scratch_dir):
    folder = f"{scratch_dir}/csv"
    import os

    os.makedirs(folder)
    # Made-up file lines for the test: one file with reordered columns, one header-only file.
    with open(f"{folder}/settlement_2025-03-15.csv", "w") as f:
        f.write("status,amount,transaction_id,merchant_id,currency,settled_at,processor_reference\n")
        f.write('SETTLED,"152,30",00000001-0000-4000-8000-000000000001,MERCH_0001,BRL,2025-03-15T10:00:00Z,PS-1\n')
    with open(f"{folder}/settlement_2025-03-16.csv", "w") as f:
        f.write("transaction_id,merchant_id,amount,currency,settled_at,processor_reference,status\n")
    rows = scan_settlement_csv(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["file_name"], r["status"], r["amount"], r["merchant_id"]) == ("settlement_2025-03-15.csv", "SETTLED", "152,30", "MERCH_0001")


def test_quality_gate_stops_publication_on_error(spark, scratch_dir):
    txns = [txn(1, "2025-03-14T10:00:00+00:00", 10.0), txn(2, "bad time", 10.0)]
    lines = [line(1, "2025-03-15", "10.00")]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines))
    published = []
    with pytest.raises(quality.QualityGateError):
        quality.gate_and_publish(inputs, f"{scratch_dir}/checks", lambda: published.append(1))
    assert not published
    stored = {r["check_name"]: r["verdict"] for r in spark.read.parquet(f"{scratch_dir}/checks").collect()}
    assert stored["rejected_internal_rows"] == "FAIL" and stored["rejected_file_lines"] == "PASS"


def test_quality_gate_passes_clean_rows(spark, scratch_dir):
    txns = [txn(1, "2025-03-14T10:00:00+00:00", 10.0)]
    lines = [line(1, "2025-03-15", "10,00")]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines))
    published = []
    quality.gate_and_publish(inputs, f"{scratch_dir}/checks", lambda: published.append(1))
    assert published == [1]
    gate = {r["check_name"]: r for r in quality.quality_gate(inputs).collect()}
    assert gate["amount_repairs"]["verdict"] == "WARN" and gate["amount_repairs"]["failures"] == 1


def test_fingerprint_ignores_order_and_partitioning(spark, inputs):
    led = inputs.ledger
    cols = ["transaction_id", "processor_reference", "category", "internal_amount", "processor_amount"]
    a = {r["reference_date"]: r["fingerprint"] for r in profiles.fingerprint(led, cols, ["reference_date"]).collect()}
    shuffled = led.repartition(3, "category").orderBy(F.rand(7))
    b = {r["reference_date"]: r["fingerprint"] for r in profiles.fingerprint(shuffled, cols, ["reference_date"]).collect()}
    assert a == b


def test_every_line_and_payment_reaches_the_ledger(spark, inputs):
    led = inputs.ledger
    lines = inputs.lines.count()
    assert led.filter(F.col("processor_reference").isNotNull() | F.col("processor_amount").isNotNull()).count() == lines
    missing = inputs.payments.join(led, "transaction_id", "left_anti").count()
    assert missing == 0
    raw = scan_table(spark, inputs.base_dir, "settlement_lines")
    dated = raw.filter(F.col("file_name").rlike(r"^settlement_\d{4}-\d{2}-\d{2}\.csv$")).count()
    valid = inputs.lines.agg(F.sum("line_count")).first()[0]
    assert valid + ingest.settlement_quarantine(inputs).count() == dated


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reversal_pairs_equal_a_plain_window(spark, data_dir, scale):
    from pyspark.sql import Window

    from paytally.plans.exceptions import reversal_pairs

    inp = Inputs(spark, f"{data_dir}/{scale}")
    lines = inp.lines.filter(F.col("transaction_id").isNotNull())
    settled = F.when(
        F.col("status") == "SETTLED",
        F.struct(F.col("processor_reference").alias("ref"), F.col("reference_date").alias("date"),
                 F.col("settled_at").alias("at"), F.col("amount").alias("amount")),
    )
    w = (Window.partitionBy("transaction_id")
         .orderBy("settled_at", F.when(F.col("status") == "SETTLED", 0).otherwise(1), "processor_reference",
                  "reference_date", "amount")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rev = lines.withColumn("prev", F.last(settled, ignorenulls=True).over(w)).filter(F.col("status") == "REVERSED")
    brute = rev.select(
        "transaction_id", F.col("processor_reference").alias("reversal_reference"), F.col("reference_date").alias("reversal_date"),
        F.col("prev.ref").alias("settled_reference"), F.col("prev.date").alias("settled_date"),
        F.floor((F.unix_timestamp("settled_at") - F.unix_timestamp("prev.at")) / 86400).cast("int").alias("days_between"),
        (F.col("prev.amount") == F.col("amount")).alias("amount_equal"), F.col("prev").isNotNull().alias("has_settlement"),
    )
    assert _ms(reversal_pairs(inp)) == _ms(brute)
