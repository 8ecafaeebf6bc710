"""Change-data-capture reduction: current state, type-2 history, replays.

The change logs carry two envelope columns, ``Op`` (I, U or D) and
``_timestamp``.  Changes of a key are ordered by ``_timestamp`` and, among
changes at the same instant, I < U < D.  Delivered rows may be exact copies;
copies never change the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.columns import op_rank


def _order(ts: str, op: str, tiebreak: Sequence[str | Column]) -> list[Column]:
    cols = [F.col(ts).desc_nulls_last(), op_rank(op).desc()]
    for c in tiebreak:
        c = F.col(c) if isinstance(c, str) else c
        cols.append(c.desc_nulls_last())
    return cols


def cdc_current_state(
    log: DataFrame,
    keys: Sequence[str],
    ts: str = "_ts",
    op: str = "Op",
    tiebreak: Sequence[str | Column] = (),
    keep_deletes: bool = False,
) -> DataFrame:
    """Keep the last change of each key; drop keys whose last change is a delete.

    ``row_number() == 1`` over the key is planned as a window group limit, so
    every map task keeps only its local latest row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(ts, op, tiebreak))
    latest = log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    if keep_deletes:
        return latest
    return latest.filter(F.col(op) != "D")


def cdc_history(
    log: DataFrame,
    keys: Sequence[str],
    ts: str = "_ts",
    op: str = "Op",
) -> DataFrame:
    """Type-2 history: one version per I or U change.

    ``valid_from`` is the change time; ``valid_to`` the next change's time
    (exclusive), null for the open version; ``is_current`` marks the open one.
    A D change starts no version but ends the one before it, so a deleted key
    has no current version.  Exact copies count once, changes without a
    readable time are left out, and a version that ends the instant it
    starts (two changes at one time) is left out.

    The next change is found in two levels, so a key with a very long
    history is never sorted whole in one task: within each (key, change
    date) by ``lead``, and across dates from each date's first change time,
    looked up over the key's dates (bounded by the calendar).
    """
    distinct = log.filter(F.col(ts).isNotNull()).dropDuplicates().withColumn("_day", F.to_date(F.col(ts)))
    local_w = Window.partitionBy(*keys, "_day").orderBy(F.col(ts), op_rank(op))
    local = distinct.withColumn("_next", F.lead(F.col(ts)).over(local_w))
    firsts = distinct.groupBy(*keys, "_day").agg(F.min(F.col(ts)).alias("_first"))
    next_day = firsts.select(
        *keys, "_day", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day")).alias("_next_day")
    )
    joined = local.join(next_day, [*keys, "_day"], "left")
    return (
        joined.withColumn("valid_from", F.col(ts))
        .withColumn("valid_to", F.coalesce(F.col("_next"), F.col("_next_day")))
        .drop("_next", "_next_day", "_day")
        .filter(F.col(op).isin("I", "U"))
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def cdc_dedup_replays(
    current: DataFrame,
    business_key: str = "transaction_id",
    row_key: str = "id",
) -> DataFrame:
    """One row per business key: the lowest row key wins.

    A replayed insert repeats the business key under a new, larger row key, so
    de-duplicating on the row key alone misses it.  ``replay_count`` is the
    number of other row keys seen for the business key.

    One aggregation per business key does both: ``min_by`` keeps the row of
    the lowest row key and ``count`` the ids, each combined map-side before
    the shuffle, so a key with millions of replays never reaches one task
    whole and the result stays partitioned by the business key.  Each column
    has its own ``min_by``, so columns that a job doesn't read are never shuffled.
    """
    return current.groupBy(business_key).agg(
        *[F.min_by(c, row_key).alias(c) for c in current.columns if c != business_key],
        (F.count(F.lit(1)) - 1).cast("int").alias("replay_count"),
    )
