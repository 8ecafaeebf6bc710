"""Numbering rows within a key without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: Sequence[Column],
    name: str = "seq",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``key`` by ``order``.

    ``bucket`` must be monotone in ``order`` (for example the date of the
    leading timestamp, nulls last).  Rows are numbered within each
    ``(key, bucket)``; per-bucket counts (combined map-side) give each
    bucket's offset through a running sum over the key's buckets, whose
    number is bounded by the calendar.  A key holding a large share of all
    rows is thus spread over its buckets instead of landing in one task.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    )
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [local[key].eqNullSafe(offsets[key]), local["_bucket"].eqNullSafe(offsets["_bucket"])])
    return joined.select(
        *[local[c] for c in df.columns],
        (offsets["_offset"] + local["_local"]).cast("int").alias(name),
    )
