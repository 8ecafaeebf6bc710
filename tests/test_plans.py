"""Plan shape: pruning on published tables, no Python or cartesian products, few shuffles."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from paytally.operators.reconcile import reconcile_run
from paytally.plans.context import Inputs


@pytest.fixture()
def inputs(spark, data_dir):
    return Inputs(spark, f"{data_dir}/sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_plan_has_no_python_or_cartesian_product(inputs):
    plan = _plan(inputs.ledger)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # Only joins adaptive execution can split on a hot key: a left outer join
    # for lines, an anti join for payments without lines.
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_daily_runs_use_splittable_joins(inputs):
    from paytally.operators.reconcile import reconcile_runs

    dates = inputs.lines.select("reference_date").distinct()
    for df in (reconcile_run(inputs.payments, inputs.lines, dt.date(2026, 3, 15)), reconcile_runs(inputs.payments, inputs.lines, dates)):
        plan = _plan(df)
        assert "FullOuter" not in plan and "CartesianProduct" not in plan


def test_hot_key_and_hot_copies(spark, scratch_dir):
    """One payment with thousands of distinct lines, and one line copied thousands of times (made up for the test)."""
    from tests.tables import line, tid, txn, write_tables

    txns = [txn(1, "2025-03-10T10:00:00+00:00", 10.0), txn(2, "2025-03-10T10:00:00+00:00", 5.0)]
    lines = [line(1, f"2025-03-{10 + k % 5:02d}", "10.00", processor_reference=f"PS-{k}") for k in range(3000)]
    lines += [line(2, "2025-03-11", "5.00")] * 3000
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=txns, settlement_lines=lines))
    led = inputs.ledger
    counts = {(r["transaction_id"], r["category"]): r["count"] for r in led.groupBy("transaction_id", "category").count().collect()}
    assert counts == {(tid(1), "MATCHED"): 3000, (tid(2), "MATCHED"): 1}
    (copy,) = inputs.lines.filter(F.col("transaction_id") == tid(2)).collect()
    assert copy["line_count"] == 3000


def test_daily_runs_shuffle_no_expanded_payments_for_a_join(spark, inputs):
    from paytally.operators.reconcile import reconcile_runs

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reconcile_runs(inputs.payments, inputs.lines, inputs.lines.select("reference_date").distinct()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and not re.search(r"hashpartitioning\(run_date#\d+, [a-z_]+#", plan)
