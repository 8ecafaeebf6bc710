"""Change-log reduction: order, replays, deletes, copies, batches."""

from paytally.plans import ingest
from paytally.plans.context import Inputs
from paytally.plans.merchants import merchant_dimension_build
from tests.tables import tid, txn, write_tables


def _payments(spark, scratch_dir, v1, v2=()):
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=list(v1), txn_log_v2=list(v2)))
    return {r["transaction_id"]: r for r in ingest.internal_payments_ingest(inputs).collect()}, inputs


def test_latest_change_wins_whatever_the_order_or_batch(spark, scratch_dir):
    ins = txn(1, "2025-03-14T10:00:00+00:00", 10.0, status="PENDING")
    upd = dict(ins, Op="U", status="COMPLETED", _timestamp="2025-03-14T12:00:00+00:00", updated_at="2025-03-14T12:00:00+00:00")
    a, _ = _payments(spark, scratch_dir, [ins, upd])
    b, _ = _payments(spark, scratch_dir, [upd], [ins])
    assert a[tid(1)]["status"] == b[tid(1)]["status"] == "COMPLETED"


def test_ties_order_insert_before_update_before_delete(spark, scratch_dir):
    ins = txn(1, "2025-03-14T10:00:00+00:00", 10.0)
    upd = dict(ins, Op="U", status="FAILED")
    got, _ = _payments(spark, scratch_dir, [upd, ins])
    assert got[tid(1)]["status"] == "FAILED"
    dele = dict(ins, Op="D")
    got, _ = _payments(spark, scratch_dir, [ins, dele])
    assert tid(1) not in got


def test_replayed_insert_keeps_lowest_id(spark, scratch_dir):
    ins = txn(5, "2025-03-14T10:00:00+00:00", 10.0)
    replay = dict(ins, id=1_000_000_005, _timestamp="2025-03-14T10:00:01+00:00")
    copy = dict(ins)
    got, inputs = _payments(spark, scratch_dir, [replay, ins, copy])
    row = got[tid(5)]
    assert row["id"] == 5 and row["replay_count"] == 1
    (r,) = ingest.replayed_inserts(inputs).collect()
    assert r["kept_id"] == 5 and list(r["replay_ids"]) == [1_000_000_005] and r["replay_count"] == 1


def test_typing_rounds_half_up_and_normalises_keys(spark, scratch_dir):
    row = txn(7, "2025-03-14T10:00:00+00:00", 1.005, transaction_id="  " + tid(7).upper() + " ", merchant_id=" merch_0003 ")
    got, _ = _payments(spark, scratch_dir, [row])
    r = got[tid(7)]
    assert str(r["amount"]) == "1.01" and r["merchant_id"] == "MERCH_0003"


def test_rejected_rows_carry_every_reason(spark, scratch_dir):
    bad = txn(9, "not a time", float("nan"), currency="XXX", status="LOST", Op="Z", transaction_id="nope")
    _, inputs = _payments(spark, scratch_dir, [bad, txn(10, "2025-03-14T10:00:00+00:00", 1.0)])
    (q,) = ingest.internal_quarantine(inputs).collect()
    assert list(q["reasons"]) == ["BAD_TRANSACTION_ID", "BAD_AMOUNT", "BAD_TIMESTAMP", "BAD_CURRENCY", "BAD_STATUS", "BAD_OP"]
    assert inputs.txn_valid.count() + inputs.txn_rejected.count() == inputs.txn_log.count()


def test_merchant_dimension_current_state(spark, scratch_dir):
    def m(i, code, ts, op="I", trade="Loja", doc="12.345.678/0001-90"):
        return dict(id=i, merchant_id=code, legal_name="Empresa", trade_name=trade, document=doc, primary_cnae="4712100",
                    created_at="2025-01-01T00:00:00+00:00", updated_at=ts, Op=op, _timestamp=ts)

    rows = [
        m(1, "MERCH_0001", "2025-01-01T00:00:00+00:00"),
        m(1, "MERCH_0001", "2025-02-01T00:00:00+00:00", "U", trade="Loja Nova"),
        m(2, " merch_0002", "2025-01-01T00:00:00+00:00", doc=None),
        m(3, "MERCH_0003", "2025-01-01T00:00:00+00:00"),
        m(3, "MERCH_0003", "2025-03-01T00:00:00+00:00", "D"),
        m(4, "MERCH_0001", "2025-01-02T00:00:00+00:00", trade="Outra"),
    ]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, merchant_log=rows))
    got = {r["merchant_id"]: r for r in merchant_dimension_build(inputs).collect()}
    assert sorted(got) == ["MERCH_0001", "MERCH_0002"]
    assert got["MERCH_0001"]["trade_name"] == "Loja Nova" and got["MERCH_0001"]["id"] == 1
    assert got["MERCH_0001"]["document"] == "12345678000190" and got["MERCH_0001"]["document_valid"]
    assert got["MERCH_0002"]["document"] is None and not got["MERCH_0002"]["document_valid"]


def test_columns_that_are_not_read_stay_out_of_the_reduction(spark, data_dir):
    from paytally.plans.context import Inputs

    amounts = Inputs(spark, f"{data_dir}/sf0.001").payments.select("transaction_id", "amount")
    plan = amounts._jdf.queryExecution().executedPlan().toString()
    assert "amount" in plan and "description" not in plan
