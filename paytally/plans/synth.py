"""Test data at scale, generated by Spark from any keyed table.

Each random draw is a hash of ``(seed, purpose, key)``: unlike ``rand(seed)``
it does not change with partitioning, so reruns and retries of lost tasks
produce the same rows.  Rates follow the distributions of the production
feeds (category 85/5/5/5, status 92/5/3, currency 95/4/1, log-normal amounts).
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import cdc_time
from paytally.schemas import MONEY, PAYMENT_METHODS, UNRECONCILED_INTERNAL, UNRECONCILED_PROCESSOR

# Category weights: matched, mismatched, processor only, internal only.
CATEGORY_WEIGHTS = [("MATCHED", 0.85), ("MISMATCHED", 0.05), ("UNRECONCILED_PROCESSOR", 0.05), ("UNRECONCILED_INTERNAL", 0.05)]
STATUS_WEIGHTS = [("COMPLETED", 0.92), ("PENDING", 0.05), ("FAILED", 0.03)]
CURRENCY_WEIGHTS = [("BRL", 0.95), ("USD", 0.04), ("EUR", 0.01)]
# Log-normal amount parameters and clamp.
AMOUNT_MU, AMOUNT_SIGMA, AMOUNT_MIN, AMOUNT_MAX = 4.5, 1.2, 0.50, 500_000.00
INDUSTRIES = 40
# Text formats of the generated rows: merchant code, processor reference,
# change-log time and settlement time.
MERCHANT_CODE_FORMAT = "MERCH_%04d"
PROCESSOR_REFERENCE_FORMAT = "PS-%s-%010d"
ISO = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def draw(seed: int, purpose: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, purpose, key)."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / F.lit(float(2**32))


def pick(u: Column, weights: list[tuple[str, float]]) -> Column:
    """Weighted choice by cumulative thresholds."""
    acc, expr = 0.0, None
    for value, w in weights[:-1]:
        acc += w
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def lognormal_amount(u1: Column, u2: Column) -> Column:
    """Box-Muller normal draw, exponentiated, clamped and rounded to cents."""
    z = F.sqrt(F.lit(-2.0) * F.log(F.greatest(u1, F.lit(1e-12)))) * F.cos(F.lit(2 * math.pi) * u2)
    x = F.exp(F.lit(AMOUNT_MU) + F.lit(AMOUNT_SIGMA) * z)
    return F.round(F.least(F.greatest(x, F.lit(AMOUNT_MIN)), F.lit(AMOUNT_MAX)), 2).cast(MONEY)


def uuid_of(seed: int, purpose: str, key: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def synth_merchants(keys: DataFrame, key: str = "key", seed: int = 42) -> DataFrame:
    """A merchant register change log: an insert per row of ``keys``, some updates and deletes.

    ``keys`` also gives each merchant's ``legal_name`` and ``trade_name``.
    """
    k = F.col(key)
    created = F.timestamp_add("SECOND", (draw(seed, "m_created", k) * 365 * 86400).cast("int"), F.lit(dt.datetime(2024, 1, 1)))
    updated = F.timestamp_add("SECOND", (draw(seed, "m_updated", k) * 180 * 86400).cast("int"), created)
    code = F.format_string(MERCHANT_CODE_FORMAT, k)
    doc = F.lpad(F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("doc"), k.cast("string"))), 1, 12), 16, 10), 14, "0")
    # Seven-digit industry codes, evenly spaced.
    cnae = F.format_string("%07d", (draw(seed, "cnae", k) * INDUSTRIES).cast("int") * (9_000_000 // INDUSTRIES) + 1_000_000)
    base = F.struct(
        k.cast("bigint").alias("id"),
        code.alias("merchant_id"),
        "legal_name",
        "trade_name",
        F.substring(doc, -14, 14).alias("document"),
        cnae.alias("primary_cnae"),
        F.date_format(created, ISO).alias("created_at"),
    )
    u = draw(seed, "m_change", k)
    rows = keys.select(
        base.alias("b"),
        F.date_format(created, ISO).alias("t_i"),
        F.date_format(updated, ISO).alias("t_u"),
        u.alias("u"),
    )
    ins = rows.select("b.*", F.col("t_i").alias("updated_at"), F.lit("I").alias("Op"), F.col("t_i").alias("_timestamp"))
    upd = rows.filter(F.col("u") < 0.10).select(
        "b.id", "b.merchant_id", "b.legal_name", F.concat(F.col("b.trade_name"), F.lit(" II")).alias("trade_name"),
        "b.document", "b.primary_cnae", "b.created_at", F.col("t_u").alias("updated_at"), F.lit("U").alias("Op"), F.col("t_u").alias("_timestamp"),
    )
    dele = rows.filter((F.col("u") >= 0.10) & (F.col("u") < 0.12)).select(
        "b.*", F.col("t_u").alias("updated_at"), F.lit("D").alias("Op"), F.col("t_u").alias("_timestamp")
    )
    return ins.unionByName(upd).unionByName(dele)


def synth_payments(
    keys: DataFrame,
    key: str = "key",
    days: int = 30,
    merchants: int = 100,
    seed: int = 42,
    start_date: dt.date = dt.date(2026, 3, 1),
) -> DataFrame:
    """Base payments: category, status, currency, merchant, time and amount per key."""
    k = F.col(key)
    created = F.timestamp_add(
        "SECOND", (draw(seed, "created", k) * days * 86400).cast("int"), F.lit(dt.datetime.combine(start_date, dt.time()))
    )
    return keys.select(
        k.cast("bigint").alias("key"),
        uuid_of(seed, "tid", k).alias("transaction_id"),
        F.format_string(MERCHANT_CODE_FORMAT, (draw(seed, "merchant", k) * merchants).cast("int") + 1).alias("merchant_id"),
        pick(draw(seed, "category", k), CATEGORY_WEIGHTS).alias("category"),
        pick(draw(seed, "status", k), STATUS_WEIGHTS).alias("status"),
        pick(draw(seed, "currency", k), CURRENCY_WEIGHTS).alias("currency"),
        lognormal_amount(draw(seed, "amount1", k), draw(seed, "amount2", k)).alias("amount"),
        created.alias("created_at"),
    )


def synth_transaction_batches(payments: DataFrame, cutoff: dt.datetime, seed: int = 42) -> DataFrame:
    """The internal change log of synthetic payments, split at the schema-drift time.

    Payments known internally get an insert; PENDING ones an update to
    COMPLETED or FAILED hours later.  Rows changed on or after ``cutoff`` are
    batch 2 and carry ``payment_method`` (60% filled); earlier rows batch 1.
    """
    p = payments.filter(F.col("category") != UNRECONCILED_PROCESSOR)
    k = F.col("key")
    updated = F.timestamp_add("SECOND", (draw(seed, "upd", k) * 180 * 60).cast("int"), F.col("created_at"))
    later = F.timestamp_add("SECOND", (3600 + draw(seed, "resolve", k) * 72 * 3600).cast("int"), F.col("created_at"))
    method = F.when(
        draw(seed, "method_fill", k) < 0.6,
        F.element_at(F.array(*[F.lit(m) for m in PAYMENT_METHODS]), (draw(seed, "method", k) * len(PAYMENT_METHODS)).cast("int") + 1),
    )
    base = p.select(
        (k + 1).alias("id"),
        "transaction_id",
        "merchant_id",
        F.col("amount").cast("double").alias("amount"),
        "currency",
        "status",
        F.concat(F.lit("Payment "), k.cast("string")).alias("description"),
        F.col("created_at").alias("c"),
        updated.alias("u"),
        later.alias("l"),
        method.alias("pm"),
        k.alias("key"),
    )
    ins = base.select("*", F.col("c").alias("ts"), F.lit("I").alias("Op"))
    resolved = pick(draw(seed, "outcome", k), [("COMPLETED", 0.8), ("FAILED", 0.2)])
    upd = base.filter(F.col("status") == "PENDING").select(
        *[c for c in base.columns if c not in ("status", "u")], resolved.alias("status"), F.col("l").alias("u"), F.col("l").alias("ts"), F.lit("U").alias("Op")
    )
    rows = ins.unionByName(upd)
    batch = F.when(F.col("ts") >= F.lit(cutoff), 2).otherwise(1)
    return rows.select(
        batch.alias("batch"),
        "id",
        "transaction_id",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "description",
        F.date_format("c", ISO).alias("created_at"),
        F.date_format("u", ISO).alias("updated_at"),
        "Op",
        F.date_format("ts", ISO).alias("_timestamp"),
        F.when(batch == 2, F.col("pm")).alias("payment_method"),
    )


def synth_settlements(payments: DataFrame, seed: int = 42) -> DataFrame:
    """Processor file lines of synthetic payments.

    Settlement 1 to 48 hours after creation; mismatches move the amount by
    0.05 to 5.00 either way (at least 0.01 remains); 30% of the other lines
    carry a one-cent rounding difference; 2% are REVERSED.
    """
    p = payments.filter(F.col("category") != UNRECONCILED_INTERNAL)
    k = F.col("key")
    settled = F.timestamp_add("SECOND", (3600 + draw(seed, "delay", k) * 47 * 3600).cast("int"), F.col("created_at"))
    sign = F.when(draw(seed, "sign", k) < 0.5, -1).otherwise(1)
    shift = F.round(F.lit(0.05) + draw(seed, "shift", k) * 4.95, 2).cast(MONEY)
    noise = F.when(draw(seed, "noise", k) < 0.3, F.lit(0.01) * sign).otherwise(0)
    amount = (
        F.when(F.col("category") == "MISMATCHED", F.greatest(F.col("amount") + shift * sign, F.lit(0.01)))
        .otherwise(F.greatest(F.col("amount") + noise, F.lit(0.01)))
        .cast(MONEY)
    )
    return p.select(
        F.concat(F.lit("settlement_"), F.date_format(settled, "yyyy-MM-dd"), F.lit(".csv")).alias("file_name"),
        "transaction_id",
        "merchant_id",
        amount.cast("string").alias("amount"),
        "currency",
        F.date_format(settled, ISO_Z).alias("settled_at"),
        F.format_string(PROCESSOR_REFERENCE_FORMAT, F.year(settled).cast("string"), k).alias("processor_reference"),
        F.when(draw(seed, "reversed", k) < 0.02, F.lit("REVERSED")).otherwise(F.lit("SETTLED")).alias("status"),
    )


@dataclass
class DirtyRates:
    """Rates of each planted defect; all zero gives clean data."""

    replay: float = 0.001
    comma: float = 0.0005
    null_merchant: float = 0.0001
    orphan: float = 0.003
    missing_z: float = 0.01
    lower_case: float = 0.0005
    late: float = 0.005

    @classmethod
    def clean(cls) -> DirtyRates:
        return cls(0, 0, 0, 0, 0, 0, 0)


def inject_dirty_data(txns: DataFrame, settlements: DataFrame, rates: DirtyRates, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Plant the known defects in a clean change log and clean file lines.

    ``txns`` has the raw change-log columns; ``settlements`` the raw text
    line columns.  Replays repeat an insert under id + 10^12 one second
    later; orphans add a REVERSED line for a payment never recorded.
    """
    tkey = F.col("id")
    replay = txns.filter((F.col("Op") == "I") & (draw(seed, "replay", tkey) < rates.replay)).select(
        *[
            (F.col("id") + F.lit(10**12)).alias("id") if c == "id"
            else F.date_format(F.timestamp_add("SECOND", F.lit(1), cdc_time("_timestamp")), ISO).alias("_timestamp") if c == "_timestamp"
            else F.col(c)
            for c in txns.columns
        ]
    )
    txns_out = txns.withColumn(
        "merchant_id", F.when(draw(seed, "null_m", tkey) < rates.null_merchant, F.lit(None).cast("string")).otherwise(F.col("merchant_id"))
    ).unionByName(replay)
    lkey = F.concat_ws("|", F.col("file_name"), F.col("transaction_id"), F.col("processor_reference"))
    late_days = (F.lit(8) + draw(seed, "late_days", lkey) * 8).cast("int")
    is_late = draw(seed, "late", lkey) < rates.late
    late_at = F.timestamp_add("DAY", late_days, F.try_to_timestamp(F.regexp_replace("settled_at", "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    s = settlements.select(
        F.when(is_late, F.concat(F.lit("settlement_"), F.date_format(late_at, "yyyy-MM-dd"), F.lit(".csv"))).otherwise(F.col("file_name")).alias("file_name"),
        "transaction_id",
        F.when(draw(seed, "lower", lkey) < rates.lower_case, F.lower("merchant_id")).otherwise(F.col("merchant_id")).alias("merchant_id"),
        F.when(draw(seed, "comma", lkey) < rates.comma, F.regexp_replace("amount", r"\.", ",")).otherwise(F.col("amount")).alias("amount"),
        "currency",
        F.when(is_late, F.date_format(late_at, ISO_Z)).otherwise(F.col("settled_at")).alias("settled_at_1"),
        "processor_reference",
        "status",
    )
    s = s.withColumn(
        "settled_at",
        F.when(draw(seed, "missing_z", lkey) < rates.missing_z, F.regexp_replace("settled_at_1", "Z$", "")).otherwise(F.col("settled_at_1")),
    ).drop("settled_at_1")
    orphans = settlements.filter(draw(seed, "orphan", lkey) < rates.orphan).select(
        "file_name",
        uuid_of(seed, "orphan", lkey).alias("transaction_id"),
        "merchant_id",
        "amount",
        F.lit("BRL").alias("currency"),
        "settled_at",
        F.concat(F.lit("PS-ORPHAN-"), F.lpad(F.conv(F.substring(F.md5(lkey), 1, 8), 16, 10), 10, "0")).alias("processor_reference"),
        F.lit("REVERSED").alias("status"),
    )
    return txns_out, s.unionByName(orphans)


def synth_recorded_results(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Stand-in service verdicts the way the production service records them.

    One row per payment key: its first line (earliest ``settled_at``, then
    ``processor_reference``, then the earliest file date; a window group
    limit keeps one row per key map-side) when that line is SETTLED, else nothing for
    keys with lines; payments with no line at all get UNRECONCILED_INTERNAL.
    No window applies, so late pairs count as matched or mismatched.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("transaction_id").orderBy(
        F.col("settled_at").asc_nulls_last(),
        F.col("processor_reference").asc_nulls_last(),
        F.col("reference_date").asc(),
        F.col("amount").asc(),
        F.col("status").asc(),
    )
    first = (
        lines.filter(F.col("transaction_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(
            F.col("transaction_id").alias("l_tid"),
            F.col("reference_date").alias("l_date"),
            F.col("amount").alias("processor_amount"),
            F.col("status").alias("l_status"),
        )
    )
    pay = payments.select(
        F.col("transaction_id").alias("p_tid"),
        F.col("amount").alias("internal_amount"),
        F.to_date("created_at").alias("c"),
    )
    j = first.join(pay, F.col("l_tid") == F.col("p_tid"), "full_outer").filter(
        (F.col("l_status") == "SETTLED") | F.col("l_tid").isNull()
    )
    diff = F.abs(F.col("processor_amount") - F.col("internal_amount")).cast(MONEY)
    category = (
        F.when(F.col("p_tid").isNull(), F.lit(UNRECONCILED_PROCESSOR))
        .when(F.col("l_tid").isNull(), F.lit(UNRECONCILED_INTERNAL))
        .when(diff <= F.lit("0.01").cast(MONEY), F.lit("MATCHED"))
        .otherwise(F.lit("MISMATCHED"))
    )
    return j.select(
        F.coalesce("l_tid", "p_tid").alias("transaction_id"),
        F.coalesce("l_date", "c").alias("anchor_date"),
        category.alias("category"),
        "internal_amount",
        "processor_amount",
        diff.alias("difference"),
    )


__all__ = [
    "DirtyRates",
    "draw",
    "inject_dirty_data",
    "synth_merchants",
    "synth_payments",
    "synth_recorded_results",
    "synth_settlements",
    "synth_transaction_batches",
]
