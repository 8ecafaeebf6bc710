"""Suggested payments for lines without a usable id, and audit events that look alike; all rows are made up."""

from pyspark.sql import functions as F

from paytally import jobs
from paytally.plans.context import Inputs
from tests.tables import line, tid, txn, write_tables

DAY = "2026-03-10"


def test_suggestions_of_hand_made_lines(spark, scratch_dir):
    created = [(1, f"{DAY}T10:00:00+00:00", 5.0), (2, "2026-03-03T00:00:00+00:00", 5.01), (3, "2026-03-02T23:59:59+00:00", 5.0), (4, f"{DAY}T23:59:59+00:00", 8.0)]
    base = write_tables(
        spark, scratch_dir,
        txn_log_v1=[txn(n, at, amount) for n, at, amount in created] + [txn(5, f"{DAY}T10:00:00+00:00", 8.0)],
        settlement_lines=[
            line(0, DAY, "5,00", transaction_id=None, processor_reference="none"),
            line(0, DAY, "5.00", transaction_id=None, processor_reference="none"),
            line(0, DAY, "5.00", transaction_id=f" {tid(2)[:9].upper()}", processor_reference="cut"),
            line(77, DAY, "8.01", processor_reference="unknown"),
            line(78, DAY, "8.02", processor_reference="two cents off"),
            line(79, DAY, "8.00", currency="USD", processor_reference="other currency"),
            line(0, DAY, "x", transaction_id=None, processor_reference="no amount"),
            line(5, DAY, "1.00", processor_reference="its payment is taken"),
        ],
    )
    found = {r.processor_reference: (r.line_transaction_id, r.candidates, r.suggested_transaction_id) for r in jobs.unidentified_line_matches(spark, base).collect()}
    assert found == {"none": (None, 2, None), "cut": (tid(2)[:9], 1, tid(2)), "unknown": (tid(77), 1, tid(4))}


def test_suggestions_equal_a_plain_comparison(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.01")
    lines = inputs.lines.join(inputs.payments, "transaction_id", "left_anti").select("reference_date", "transaction_id", "merchant_id", "currency", "amount", "processor_reference", F.lit("").alias("start"))
    bad = inputs.lines_rejected.filter("forall(reasons, r -> r like '%TRANSACTION_ID')")
    lines = lines.unionByName(bad.select(*lines.columns[:-1], F.coalesce("transaction_id", F.lit("")).alias("start"))).distinct()
    free = inputs.payments.join(inputs.lines, "transaction_id", "left_anti").select(F.col("transaction_id").alias("id"), F.col("merchant_id").alias("m"), F.col("currency").alias("c"), F.col("amount").alias("a"), F.to_date("created_at").alias("d"))
    near = "merchant_id = m and currency = c and abs(amount - a) <= 0.01 and datediff(reference_date, d) between 0 and 7 and startswith(id, start)"
    plain = lines.join(free, F.expr(near)).groupBy(*lines.columns).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    expected = sorted(str((r.reference_date, r.transaction_id, r.processor_reference, r.n, r.id if r.n == 1 else None)) for r in plain.collect())
    got = jobs.unidentified_line_matches(spark, inputs.base_dir).collect()
    assert expected and sorted(str((r.reference_date, r.line_transaction_id, r.processor_reference, r.candidates, r.suggested_transaction_id)) for r in got) == expected
