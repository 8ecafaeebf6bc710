"""Dropping replayed inserts from the live change stream with bounded state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paytally.functions.columns import cdc_time

OUTPUT_SCHEMA = "id long, transaction_id string, Op string, status string, _timestamp string"
# Payments share state in this many groups, so the work per group is spread over many of them.
KEY_GROUPS = 2048
# Of each payment of a group that may still be replayed, the time of its first insert.
STATE_SCHEMA = "payments array<string>, first_us array<long>"


def _first_insert_filter(delay_us: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["_us", "id"], kind="stable")
        first = dict(zip(*state.get)) if state.exists else {}
        keep = []
        for payment, us in zip(rows["transaction_id"].tolist(), rows["_us"].tolist()):
            keep.append(payment not in first or us > first[payment] + delay_us)
            first.setdefault(payment, us)
        # Later rows lie beyond the watermark, so payments whose delay ended before it need no state.
        watermark_us = state.getCurrentWatermarkMs() * 1000
        first = {payment: us for payment, us in first.items() if us + delay_us > watermark_us}
        if first:
            state.update((list(first), list(first.values())))
            # Rounded up to lie beyond the watermark, as a timeout must.
            state.setTimeoutTimestamp((max(first.values()) + delay_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield rows.loc[keep, ["id", "transaction_id", "Op", "status", "_timestamp"]]

    return fn


def dedup_replays_stream(log_stream: DataFrame, delay: str = "10 minutes", delay_seconds: int = 600) -> DataFrame:
    """Every U and D row unchanged; of a payment's inserts within ``delay`` of its first, one.

    Inserts are handled in groups of payments, with an event-time watermark of
    ``delay``: a payment's state (the time of its first insert) is dropped
    once the watermark passes that time plus the delay, at the latest with its
    group's youngest, so state stays bounded.  Inserts further than ``delay``
    from the first are all kept, as are those whose time can't be read.
    """
    ts = cdc_time("_timestamp")
    typed = log_stream.withColumn("_ts", ts)
    dated_insert = F.col("Op").eqNullSafe("I") & F.col("_ts").isNotNull()
    others = typed.filter(~dated_insert).select("id", "transaction_id", "Op", "status", "_timestamp")
    inserts = (
        typed.filter(dated_insert)
        .select("id", "transaction_id", "Op", "status", "_timestamp", "_ts", F.unix_micros("_ts").alias("_us"))
        .withColumn("_group", F.pmod(F.xxhash64("transaction_id"), F.lit(KEY_GROUPS)))
        .withWatermark("_ts", delay)
        .groupBy("_group")
        .applyInPandasWithState(
            _first_insert_filter(delay_seconds * 1_000_000),
            OUTPUT_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return others.unionByName(inserts)
