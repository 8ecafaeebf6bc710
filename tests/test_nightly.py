"""The nightly job over CSV files: dates that tie are published, others keep what they had."""

import csv
import os

from paytally import jobs
from paytally.schemas import SETTLEMENT_FIELDS
from tests.tables import line, txn, write_tables
from tests.test_investigations import run

FIRST, SECOND = "2026-03-10", "2026-03-11"


def _write_file(folder: str, day: str, rows: list[dict], order: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/settlement_{day}.csv", "w", newline="") as f:
        out = csv.DictWriter(f, order, extrasaction="ignore")
        out.writeheader()
        out.writerows(rows)


def test_reruns_and_corrected_files_on_one_store(spark, scratch_dir):
    # Made-up payments and lines; the second file first arrives with every line twice.
    base = write_tables(
        spark, scratch_dir,
        txn_log_v1=[txn(n, f"{FIRST}T10:00:00+00:00", 5.0) for n in range(4)],
        recon_runs=[run(1, FIRST, 3), run(2, SECOND, 1)],
    )
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    second = [line(2, SECOND, "9,00")]
    _write_file(landing, FIRST, [line(0, FIRST, "5.00"), line(1, FIRST, "5.00"), line(1, FIRST, "five")], SETTLEMENT_FIELDS)
    _write_file(landing, SECOND, second * 2, SETTLEMENT_FIELDS[::-1])

    def nightly():
        return [tuple(r)[1:] for r in jobs.gated_daily_publication(spark, base, landing, store).orderBy("reference_date").collect()]

    def published(name):
        return sorted(str(r[0]) for r in spark.read.parquet(f"{store}/{name}").select("reference_date").collect())

    before = [(3, 3, 2, 1, 3, 2, "PUBLISHED"), (1, 2, 2, 0, 1, 0, "HELD")]
    assert nightly() == before
    assert published("ledger") == [FIRST] * 3
    assert nightly() == before
    assert published("ledger") == [FIRST] * 3 and published("settlement_quarantine") == [FIRST]

    _write_file(landing, SECOND, second, SETTLEMENT_FIELDS)
    assert nightly()[1] == (1, 1, 1, 0, 1, 0, "PUBLISHED")
    assert published("ledger") == [FIRST] * 3 + [SECOND]

    # A faulty copy sent later is held back, and the published rows stay.
    _write_file(landing, SECOND, second * 3, SETTLEMENT_FIELDS)
    assert nightly()[1][-1] == "HELD"
    assert published("ledger") == [FIRST] * 3 + [SECOND]
