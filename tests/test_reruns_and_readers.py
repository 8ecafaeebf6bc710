"""Reruns on one store, CSV headers, and late rows, on rows made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paytally.functions.columns import cdc_time
from paytally.plans.context import Inputs
from paytally.plans.runs import run_control_totals
from paytally.sources.csv_files import scan_settlement_csv
from paytally.sources.sinks import replace_partitions
from paytally.streaming.replays import dedup_replays_stream
from tests.tables import line, tid, txn, write_tables


def run(status, op="U"):
    at = "2026-03-11T02:00:00+00:00"
    return dict(id=7, reference_date="2026-03-10", file_name="settlement_2026-03-10.csv", status=status, total_transactions=2,
                started_at=at, completed_at=None, created_at=at, _timestamp=at, Op=op)


@pytest.mark.parametrize(
    ("header", "row"),
    [
        ("batch,transaction_id,amount", "b1,{t},1.00"),
        ('"amount","transaction_id"', "1.00,{t}"),
        ("﻿Transaction_ID, Amount", "{t},1.00"),
    ],
)
def test_csv_columns_are_bound_by_any_header(spark, scratch_dir, header, row):
    with open(f"{scratch_dir}/settlement_2026-03-10.csv", "w", encoding="utf-8") as f:
        f.write(f"{header}\n{row.format(t=tid(1))}\n")
    rows = scan_settlement_csv(spark, scratch_dir).collect()
    assert [(r.file_name, r.transaction_id, r.amount, r.currency) for r in rows] == [("settlement_2026-03-10.csv", tid(1), "1.00", None)]


def test_csv_without_a_known_column_is_an_error(spark, scratch_dir):
    with open(f"{scratch_dir}/settlement_2026-03-10.csv", "w", encoding="utf-8") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(ValueError, match="no known column"):
        scan_settlement_csv(spark, scratch_dir)


def test_only_full_dates_are_times(spark):
    texts = ["12:30:00", "2026", "2026-03-06T09:48:55+00:00", "2026-03-06 09:48:55", "2026-13-06T09:48:55Z", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", cdc_time("t").alias("t")).collect()
    assert [r.t is not None for r in sorted(rows)] == [False, False, True, True, False, False]


def test_small_negative_amounts_are_rejected(spark, scratch_dir):
    rows = [txn(1, "2026-03-10T10:00:00+00:00", -0.004), txn(2, "2026-03-10T10:00:00+00:00", 0.0)]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=rows))
    assert [r.id for r in inputs.payments.collect()] == [2]


def test_orphans_count_invalid_reversals_too(spark, scratch_dir):
    lines = [line(5, "2026-03-10", "abc", status="REVERSED"), line(6, "2026-03-10", "1.00", status="REVERSED")]
    lines.append(dict(line(7, "2026-03-10", "1.00", status="REVERSED"), transaction_id=None))
    pays = [txn(6, "2026-03-10T10:00:00+00:00", 1.0)]
    inputs = Inputs(spark, write_tables(spark, scratch_dir, txn_log_v1=pays, settlement_lines=lines, recon_runs=[run("COMPLETED", "I")]))
    assert [(r.file_lines, r.orphan_lines) for r in run_control_totals(inputs).collect()] == [(3, 2)]


def test_partitions_get_few_files(spark, scratch_dir):
    rows = spark.range(0, 4000, numPartitions=16).select("id", F.expr("date_add(date'2026-03-01', cast(id % 20 as int))").alias("day"))
    replace_partitions(rows, f"{scratch_dir}/t", "day")
    files = spark.read.parquet(f"{scratch_dir}/t").select(F.input_file_name()).distinct().count()
    assert 20 <= files <= 40


def test_a_late_replay_in_a_later_batch_is_handled(spark, scratch_dir):
    schema = "id long, transaction_id string, Op string, status string, _timestamp string"
    batches = [[(1, "a", "10:00")], [(2, "b", "12:00")], [(3, "a", "12:05"), (4, "b", "12:01")]]
    os.mkdir(f"{scratch_dir}/in")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    seen = []
    for batch in batches:
        rows = [(i, t, "I", "PENDING", f"2026-03-10T{at}:00+00:00") for i, t, at in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        query = (
            dedup_replays_stream(source)
            .writeStream.foreachBatch(lambda df, _: seen.extend(r.id for r in df.collect()))
            .option("checkpointLocation", f"{scratch_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        assert query.awaitTermination(120)
    assert sorted(seen) == [1, 2, 3]
