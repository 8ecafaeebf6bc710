"""Streams end equal to the batch jobs, whatever the arrival order, also after a restart."""

import dataclasses
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from paytally.plans.context import Inputs
from paytally.plans.merchants import merchant_dimension_build
from paytally.streaming import cdc as cdc_streams
from tests.oracle import rows_of
from tests.tables import tid, txn


@pytest.fixture()
def inputs(spark, data_dir):
    return Inputs(spark, f"{data_dir}/sf0.001")


def _land(df, folder, parts):
    """Write ``df`` into ``folder`` as one file per group, like arriving extracts."""
    for p in parts:
        df.filter(p).coalesce(1).write.mode("append").parquet(folder)


def _ms(df, cols=None):
    cols = cols or df.columns
    return sorted(rows_of(df, cols), key=repr)


def _file_names(inputs):
    return sorted(r[0] for r in inputs.settlement_lines.select("file_name").distinct().collect())


def _change(n, op, hour, row_id=None, **columns):
    """A made-up change of payment ``n`` on 14 March 2025."""
    row = txn(n, "2025-03-14T01:00:00+00:00", 10.0) | columns
    return row | {"Op": op, "_timestamp": f"2025-03-14T{hour:02d}:00:00+00:00", "batch": 1} | ({"id": row_id} if row_id else {})


@pytest.mark.parametrize("fold_share", [0.0, 0.25, 1e9])
def test_upserts_merge_late_deleted_and_replayed_changes(spark, scratch_dir, fold_share):
    store, table = cdc_streams.UpsertStore(spark, scratch_dir, fold_share), cdc_streams.PAYMENTS
    assert cdc_streams.read_payments(store).collect() == []
    batches = [
        [_change(n, "I", 1) for n in range(1, 7)] + [_change(7, "U", 5, status="FAILED")],
        [_change(1, "D", 3), _change(2, "U", 4, status="FAILED"), _change(3, "I", 2, row_id=9_003), _change(7, "I", 1)],
        # Late changes lose: an update before the delete of 1 and one before the update of 2.
        [_change(1, "U", 2), _change(2, "U", 3, status="PENDING"), _change(4, "I", 2, row_id=9_004)],
        # The first row of 3 is deleted, so its replay counts; row id of 5 turns out to belong to payment 8.
        [_change(3, "D", 6), _change(8, "U", 6, row_id=_change(5, "I", 1)["id"])],
        [],
    ]
    seen = []
    for epoch, rows in enumerate(batches):
        seen += rows
        before = store.folded()
        for _ in range(2):  # A batch may be repeated after a stop.
            store.upsert(table, spark.createDataFrame(rows, table.raw), epoch)
        expected = table.reduce(table.typed(spark.createDataFrame(seen, table.raw))).select(*table.columns)
        assert _ms(cdc_streams.read_payments(store)) == _ms(expected)
        if fold_share > 1 and epoch:
            assert store.folded() == before and len(store.pending()) == epoch
    rows = {r["transaction_id"]: r for r in cdc_streams.read_payments(store).collect()}
    assert set(rows) == {tid(n) for n in (2, 3, 4, 6, 7, 8)}
    assert (rows[tid(2)]["status"], rows[tid(3)]["id"], rows[tid(4)]["replay_count"], rows[tid(7)]["status"]) == ("FAILED", 9_003, 1, "FAILED")


def test_fold_that_stops_half_way_leaves_the_former_state_in_use(spark, scratch_dir):
    store, table = cdc_streams.UpsertStore(spark, scratch_dir, 0.0), cdc_streams.PAYMENTS
    store.upsert(table, spark.createDataFrame([_change(1, "I", 1)], table.raw), 0)
    broken = dataclasses.replace(table, reduce=lambda state: state.select(F.raise_error(F.lit("stopped")).alias("id")))
    with pytest.raises(Exception):
        store.upsert(broken, spark.createDataFrame([_change(2, "I", 1)], table.raw), 1)
    assert store.folded() == 0
    assert {r["transaction_id"] for r in cdc_streams.read_payments(store).collect()} == {tid(1), tid(2)}
