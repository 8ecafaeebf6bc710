"""Several processors in one ledger, and tables that are released together; all rows are made up."""

import os
from decimal import Decimal

import pytest

from paytally import jobs
from paytally.plans.context import Inputs
from paytally.plans.release import LEDGER_TABLES, ReleaseStore
from tests.tables import line, txn, write_tables
from tests.test_investigations import run

DAY = "2026-03-10"


def test_readers_see_whole_releases_only(spark, scratch_dir):
    def inputs(payments: int, declared: int) -> Inputs:
        base = write_tables(
            spark, scratch_dir,
            txn_log_v1=[txn(n, f"{DAY}T10:00:00+00:00", 5.0) for n in range(payments)],
            settlement_lines=[line(0, DAY, "5.00")],
            recon_runs=[run(1, DAY, declared)],
        )
        return Inputs(spark, base)

    root = f"{scratch_dir}/releases"
    store = ReleaseStore(spark, root)

    def seen():
        total = store.read("ops_daily_health").collect()[0].total
        assert store.read("reconciliation_ledger").count() == total and len(store.releases()) == releases
        return total

    assert store.releases() == []
    assert jobs.release_ledger(inputs(2, 1), root, "monday") == "RELEASED"
    releases = 1
    assert seen() == 2

    def stop(_, done):
        assert set(done) == {"reconciliation_ledger"}
        raise InterruptedError

    with pytest.raises(InterruptedError):
        jobs.release_ledger(inputs(3, 1), root, "tuesday", LEDGER_TABLES | {"ops_daily_health": stop})
    assert seen() == 2
    assert jobs.release_ledger(inputs(3, 9), root, "tuesday") == "REFUSED"
    assert seen() == 2
    assert jobs.release_ledger(inputs(3, 1), root, "tuesday") == "RELEASED"
    releases = 2
    assert seen() == 3
    assert store.read("reconciliation_ledger", store.releases()[0]).count() == 2
    logged = [(r.label, r.outcome) for r in store.runs().orderBy("at").collect()]
    assert logged == [("monday", "STARTED"), ("monday", "RELEASED")] + [("tuesday", o) for o in ("STARTED", "STARTED", "REFUSED", "STARTED", "RELEASED")]
    verdicts = spark.read.parquet(f"{root}/checks/tuesday")
    assert verdicts.filter("verdict = 'FAIL'").select("check_name").distinct().collect()[0].check_name == "declared_total_gap"


def test_a_release_derives_payments_and_lines_once(spark, scratch_dir):
    base = write_tables(
        spark, scratch_dir,
        txn_log_v1=[txn(0, f"{DAY}T10:00:00+00:00", 5.0)], settlement_lines=[line(0, DAY, "5.00")], recon_runs=[run(1, DAY, 1)],
    )
    plans = []

    def ledger(inputs, done):
        plans.append(inputs.ledger._jdf.queryExecution().executedPlan().toString())
        return inputs.ledger

    root = f"{scratch_dir}/releases"
    assert jobs.release_ledger(Inputs(spark, base), root, "monday", {"ledger": ledger}) == "RELEASED"
    assert "txn_log" not in plans[0] and "Window" not in plans[0]
    assert ReleaseStore(spark, root).read("ledger").collect()[0].category == "MATCHED"
    assert sorted(os.listdir(root)) == ["checks", "releases", "runs", "visible"]
