"""Matching rules on hand-made rows: tolerance, window edges, one-sided rows."""

import datetime as dt

from paytally.operators.reconcile import reconcile_run
from paytally.plans.context import Inputs
from paytally.plans.exceptions import late_settlements
from tests.tables import line, tid, txn, write_tables

D = dt.date(2025, 3, 15)

# (case, internal created_at or None, internal amount, file amount or None, expected category or None)
CASES = [
    ("equal", "2025-03-14T10:00:00+00:00", 100.00, "100.00", "MATCHED"),
    ("one cent over", "2025-03-14T10:00:00+00:00", 100.00, "100.01", "MATCHED"),
    ("one cent under", "2025-03-14T10:00:00+00:00", 100.00, "99.99", "MATCHED"),
    ("two cents over", "2025-03-14T10:00:00+00:00", 100.00, "100.02", "MISMATCHED"),
    ("comma decimal", "2025-03-14T10:00:00+00:00", 152.30, "152,30", "MATCHED"),
    ("first second of window", "2025-03-08T00:00:00+00:00", 10.00, "10.00", "MATCHED"),
    ("one second too old", "2025-03-07T23:59:59+00:00", 10.00, "10.00", "UNRECONCILED_PROCESSOR"),
    ("last second of window", "2025-03-15T23:59:59+00:00", 10.00, "10.00", "MATCHED"),
    ("created after window", "2025-03-16T00:00:00+00:00", 10.00, "10.00", "UNRECONCILED_PROCESSOR"),
    ("internal only", "2025-03-12T10:00:00+00:00", 10.00, None, "UNRECONCILED_INTERNAL"),
    ("internal only, out of scope", "2025-03-01T10:00:00+00:00", 10.00, None, None),
    ("processor only", None, None, "10.00", "UNRECONCILED_PROCESSOR"),
]


def _inputs(spark, scratch_dir):
    txns, lines = [], []
    for i, (_, created, amt, file_amt, _) in enumerate(CASES, start=1):
        if created is not None:
            txns.append(txn(i, created, amt))
        if file_amt is not None:
            lines.append(line(i, "2025-03-15", file_amt))
    base = write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines)
    return Inputs(spark, base)


def test_daily_run_edge_cases(spark, scratch_dir):
    inputs = _inputs(spark, scratch_dir)
    got = {r["transaction_id"]: r["category"] for r in reconcile_run(inputs.payments, inputs.lines, D).collect()}
    for i, (case, _, _, _, expected) in enumerate(CASES, start=1):
        assert got.get(tid(i)) == expected, case
    assert len(got) == sum(1 for c in CASES if c[4] is not None)


def test_differences_are_exact_decimals(spark, scratch_dir):
    inputs = _inputs(spark, scratch_dir)
    rows = {r["transaction_id"]: r for r in reconcile_run(inputs.payments, inputs.lines, D).collect()}
    assert str(rows[tid(2)]["difference"]) == "0.01"
    assert str(rows[tid(4)]["difference"]) == "0.02"
    assert rows[tid(10)]["difference"] is None
    assert rows[tid(12)]["internal_amount"] is None


def test_ledger_window_and_late_pairs(spark, scratch_dir):
    """A line outside the window leaves one row per side; inside it pairs once."""
    txns = [txn(1, "2025-03-01T10:00:00+00:00", 50.0), txn(2, "2025-03-10T10:00:00+00:00", 20.0)]
    lines = [line(1, "2025-03-12", "50.00"), line(2, "2025-03-12", "20.00"), line(2, "2025-03-14", "20.00", status="REVERSED")]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines))
    rows = inputs.ledger.collect()
    by = sorted((r["transaction_id"], r["category"], str(r["reference_date"])) for r in rows)
    assert by == [
        (tid(1), "UNRECONCILED_INTERNAL", "2025-03-01"),
        (tid(1), "UNRECONCILED_PROCESSOR", "2025-03-12"),
        (tid(2), "MATCHED", "2025-03-12"),
        (tid(2), "MATCHED", "2025-03-14"),
    ]
    late = late_settlements(inputs).collect()
    assert [(r["transaction_id"], r["days_late"]) for r in late] == [(tid(1), 4)]


def test_status_merchant_currency_never_change_category(spark, scratch_dir):
    txns = [txn(1, "2025-03-14T10:00:00+00:00", 10.0, status="FAILED", merchant_id="MERCH_0002", currency="USD")]
    lines = [line(1, "2025-03-15", "10.00", merchant_id="merch_0009", currency="BRL")]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines))
    (row,) = inputs.ledger.collect()
    assert row["category"] == "MATCHED"
    assert row["merchant_id"] == "MERCH_0002" and row["currency"] == "USD"


def test_null_keys_on_both_sides(spark, scratch_dir):
    txns = [txn(1, "2025-03-14T10:00:00+00:00", 10.0, transaction_id=None)]
    lines = [line(2, "2025-03-15", "10.00", transaction_id=None), line(3, "2025-03-15", "abc"), line(4, "2025-03-15", "1.005")]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines))
    assert inputs.ledger.count() == 0
    reasons = sorted(tuple(r["reasons"]) for r in inputs.lines_rejected.collect())
    assert reasons == [("BAD_AMOUNT",), ("BAD_AMOUNT",), ("NULL_TRANSACTION_ID",)]
    assert [tuple(r["reasons"]) for r in inputs.txn_rejected.collect()] == [("BAD_TRANSACTION_ID",)]
