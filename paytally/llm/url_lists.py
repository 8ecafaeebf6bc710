"""Filtering of crawled addresses by domain lists that change over time.

List entries are dated.  Each stays in force until the next entry for the same domain, which gives
validity intervals.  An as-of join then judges every capture by the entries in force when it was
fetched.  An entry for a domain also holds for its subdomains; the longest matching domain decides.

The intervals are first resolved per host, so each capture meets one row, whatever its host's share
of all captures.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (``domain``, ``listed_at``, ``action``) into intervals.

    Returns ``domain``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null: still valid).
    Rows without domain or time are left out.  Of entries with the same domain and time, ``block``
    wins over any other action.
    """
    known = entries.select(F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "listed_at", "action").filter(
        "domain <> '' and listed_at is not null"
    )
    single = known.groupBy("domain", "listed_at").agg(
        F.when(F.max(F.expr("coalesce(action = 'block', false)")), "block").otherwise("allow").alias("action")
    )
    order = Window.partitionBy("domain").orderBy("listed_at")
    return single.select(
        "domain", "action", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(order).alias("valid_to")
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge captures (``page_id``, ``url``, ``fetched_at``) by the list entries in force at the time.

    Returns ``page_id``, ``url``, ``host``, ``fetched_at``, ``rule`` (the domain that decides, or
    null), ``valid_from`` of that entry and ``allowed``, which is false only under a ``block`` entry.

    A capture without host or time matches no entry and is allowed.  Repeated captures are judged
    once each.  With no entries all captures are allowed.  Other columns are ignored.
    """
    judged = captures.select("page_id", "url", host_of(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    domains = judged.select("host").filter("host is not null").distinct().select(
        "host", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, 1000), "."))).alias("depth", "domain")
    )
    rules = (
        domains.join(validity_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "valid_from", "valid_to", "domain", "action"))).alias("rules"))
    )
    in_force = F.filter(
        "rules",
        lambda r: (r["valid_from"] <= F.col("fetched_at")) & (r["valid_to"].isNull() | (F.col("fetched_at") < r["valid_to"])),
    )
    return (
        judged.join(rules, "host", "left")
        .withColumn("entry", F.get(in_force, F.lit(0)))
        .select(
            "page_id",
            "url",
            "host",
            "fetched_at",
            F.col("entry.domain").alias("rule"),
            F.col("entry.valid_from").alias("valid_from"),
            F.coalesce(F.col("entry.action") != "block", F.lit(True)).alias("allowed"),
        )
    )
