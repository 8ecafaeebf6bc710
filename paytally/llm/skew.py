"""A join that stays even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_unique(rows: DataFrame, unique: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``unique``, which has one row per key.

    ``weight`` is a column of ``unique``: how many of ``rows`` have the key.  Keys of more than a
    thousandth of all of them, so fewer than a thousand keys, are broadcast and their rows stay where they are.
    """
    total = unique.agg(F.sum(weight)).first()[0] or 0
    frequent = unique.filter(F.col(weight) * SHARE > total).withColumn("_found", F.lit(True))
    marked = rows.join(F.broadcast(frequent), keys, "left")
    others = marked.filter("_found is null").select(*rows.columns)
    return (
        marked.filter("_found")
        .drop("_found")
        .unionByName(others.join(unique.filter(F.col(weight) * SHARE <= total), keys))
    )
