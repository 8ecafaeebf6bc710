"""Investigation jobs on small rows made up for each rule."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from paytally import jobs
from tests.tables import line, tid, txn, write_tables


def run(run_id: int, day: str, lines: int, status: str = "COMPLETED") -> dict:
    at = f"{day}T20:00:00+00:00"
    return dict(
        id=run_id, reference_date=day, file_name=f"settlement_{day}.csv", status=status, total_transactions=lines,
        started_at=at, completed_at=at if status == "COMPLETED" else None, created_at=at, Op="I", _timestamp=at,
    )


def verdict(n: int, run_id: int, category: str = "MATCHED", merchant: str = "MERCH_0001") -> dict:
    at = "2026-03-10T21:00:00+00:00"
    return dict(id=n, run_id=run_id, transaction_id=tid(n), merchant_id=merchant, category=category, created_at=at, Op="I", _timestamp=at)


def test_outage_trace_names_the_first_broken_stage(spark, scratch_dir):
    days = [f"2026-03-{d}" for d in (10, 11, 12, 13, 14)]
    base = write_tables(
        spark, scratch_dir,
        txn_log_v1=[txn(n, f"{d}T10:00:00+00:00", 5.0) for n, d in enumerate(days[:4])],
        settlement_lines=[line(0, days[0], "5.00"), line(2, days[2], "5.00"), line(3, days[3], "5.00"), line(4, days[4], "5.00")],
        recon_runs=[run(1, days[0], 1), run(2, days[2], 1, "IN_PROGRESS"), run(3, days[3], 1)],
        recon_results=[verdict(1, 1)],
    )
    got = [(r.broken_stage, r.run_status, r.days_since_good) for r in jobs.data_outage_trace(spark, base).orderBy("calendar_date").collect()]
    assert got == [("NONE", "COMPLETED", 0), ("FILE", None, 1), ("RUN", "IN_PROGRESS", 2), ("VERDICTS", "COMPLETED", 3), ("PAYMENTS", None, 4)]


def test_restatement_splits_the_change_by_cause(spark, scratch_dir):
    day, later = "2026-03-10T10:00:00+00:00", "2026-03-11T00:00:00+00:00"
    base = write_tables(
        spark, scratch_dir,
        txn_log_v1=[
            txn(1, day, 10.0), txn(1, day, 12.5, Op="U", _timestamp=later),
            txn(2, day, 20.0, status="PENDING"), txn(2, day, 20.0, Op="U", _timestamp=later),
            txn(3, day, 40.0), txn(3, day, 40.0, status="FAILED", Op="U", _timestamp=later),
            txn(4, day, 80.0), dict(txn(4, day, 81.0), id=1_000_004),
            txn(5, day, 160.0), txn(5, day, 160.0, Op="D", _timestamp=later),
        ],
    )
    (row,) = jobs.internal_volume_restatement(spark, base).collect()
    money = [Decimal(x) for x in ("290.00", "112.50", "20.00", "200.00", "2.50")]
    assert (row.day, row.currency, row.reported_count, row.current_count) == (dt.date(2026, 3, 10), "BRL", 4, 3)
    assert [row.reported_amount, row.current_amount, row.added_amount, row.removed_amount, row.repriced_amount] == money


def test_watchlist_needs_three_rises_within_the_months_on_record(spark, scratch_dir):
    counts = {"MERCH_0001": [0, 1, 2, 3], "MERCH_0002": [1, 2, 3, 3], "MERCH_0003": [2, 3, 4, 5], "MERCH_0004": [0, 0, 1, 2]}
    rows = []
    for merchant, months in counts.items():
        for month, n in enumerate(months, start=1):
            for k in range(n):
                code = merchant if k % 2 else f" {merchant.lower()} "
                rows.append(dict(id=len(rows), reference_date=f"2026-{month:02d}-05", transaction_id=tid(k), merchant_id=code, category="MISMATCHED"))
    rows += [dict(rows[0]), dict(rows[0], id=9_999, reference_date="05/01/2025")]
    base = write_tables(spark, scratch_dir, results_archive=rows)
    got = sorted(tuple(r) for r in jobs.merchant_dispute_watchlist(spark, base).collect())
    assert got == [("MERCH_0001", dt.date(2026, 4, 1), 3, 0), ("MERCH_0003", dt.date(2026, 4, 1), 5, 2)]


def test_drivers_sum_to_the_change_of_the_overall_rate(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    health = {r.reference_date: (r.total, r.total - r.matched) for r in jobs.ops_daily_health(spark, base).collect()}

    def rate(last: dt.date) -> float | None:
        days = [health.get(last - dt.timedelta(days=k), (0, 0)) for k in range(7)]
        rows = sum(n for n, _ in days)
        return sum(bad for _, bad in days) / rows if rows else None

    sums, unknown = defaultdict(float), set()
    for r in jobs.discrepancy_rise_drivers(spark, base).collect():
        if r.contribution is None:
            unknown.add(r.reference_date)
        else:
            sums[r.reference_date, r.dimension] += r.contribution
    assert {d for d, _ in sums} | unknown == set(health)
    assert unknown == {d for d in health if rate(d - dt.timedelta(days=7)) is None}
    for (day, _), change in sums.items():
        assert change == pytest.approx(rate(day) - rate(day - dt.timedelta(days=7)))
