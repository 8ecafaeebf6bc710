"""Typing, repair and validation of the raw inputs.

Each ``type_*`` function keeps every input row and adds the typed values and a
``reasons`` array naming every rule the row fails (empty when it passes), so
accepted plus rejected rows always equal the input.  :func:`split_valid` then
separates the two sides with two filters over the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import (
    AMOUNT_PATTERN,
    COMMA_DECIMAL_PATTERN,
    DATED_FILE_PATTERN,
    SETTLED_AT_FORMAT,
    SETTLED_AT_PATTERN,
    cdc_time,
    is_payment_key,
    is_true,
    merchant_code,
    money_from_double,
    payment_key,
    reasons,
)
from paytally.schemas import (
    CURRENCIES,
    INTERNAL_STATUSES,
    MONEY,
    OPS,
    PROCESSOR_STATUSES,
    SETTLEMENT_FIELDS,
)


def split_valid(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) halves of a typed frame, by its ``reasons`` column."""
    valid = typed.filter(F.size("reasons") == 0)
    rejected = typed.filter(F.size("reasons") > 0)
    return valid, rejected


# --------------------------------------------------------------------------
# Internal payments change log
# --------------------------------------------------------------------------


def type_internal_log(log: DataFrame) -> DataFrame:
    """Type the internal change log and name the rules each row fails.

    Rules, in order: BAD_TRANSACTION_ID (null, or not 8-4-4-4-12 hex after trim,
    case ignored), BAD_AMOUNT (null, not finite or negative), BAD_TIMESTAMP
    (created_at, updated_at or _timestamp null or unparsable), BAD_CURRENCY,
    BAD_STATUS, BAD_OP.  A null merchant is not a failure.
    """
    tid = payment_key("transaction_id")
    # The sign is checked before rounding: -0.004 is negative, not zero.
    amount = F.when(F.col("amount") >= 0, money_from_double("amount"))
    created = cdc_time("created_at")
    updated = cdc_time("updated_at")
    ts = cdc_time("_timestamp")
    currency = F.upper(F.trim("currency"))
    typed = log.select(
        "batch",
        "id",
        F.col("transaction_id").alias("raw_transaction_id"),
        tid.alias("transaction_id"),
        merchant_code("merchant_id").alias("merchant_id"),
        amount.alias("amount"),
        currency.alias("currency"),
        F.col("status"),
        F.col("description"),
        F.col("payment_method"),
        created.alias("created_at"),
        updated.alias("updated_at"),
        F.col("Op"),
        F.col("_timestamp").alias("raw_timestamp"),
        ts.alias("_ts"),
    )
    return typed.withColumn(
        "reasons",
        reasons(
            (is_payment_key(F.col("transaction_id")), "BAD_TRANSACTION_ID"),
            (F.col("amount") >= 0, "BAD_AMOUNT"),
            (
                F.col("created_at").isNotNull()
                & F.col("updated_at").isNotNull()
                & F.col("_ts").isNotNull(),
                "BAD_TIMESTAMP",
            ),
            (F.col("currency").isin(CURRENCIES), "BAD_CURRENCY"),
            (F.col("status").isin(INTERNAL_STATUSES), "BAD_STATUS"),
            (F.col("Op").isin(OPS), "BAD_OP"),
        ),
    )


# --------------------------------------------------------------------------
# Processor settlement file lines
# --------------------------------------------------------------------------


def with_file_date(lines: DataFrame) -> DataFrame:
    """Add ``reference_date`` from a ``settlement_YYYY-MM-DD.csv`` file name.

    Undated names (such as the copy of the latest file) give null.
    """
    day = F.regexp_extract("file_name", DATED_FILE_PATTERN, 1)
    return lines.withColumn(
        "reference_date",
        F.when(F.col("file_name").rlike(DATED_FILE_PATTERN), F.try_to_date(day, "yyyy-MM-dd")),
    )


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines of dated files only, with their business date."""
    return with_file_date(lines).filter(F.col("reference_date").isNotNull())


def feed_column(lines: DataFrame) -> list[str]:
    """The column that says which processor sent a line, where several feeds are read together."""
    return [FEED] if FEED in lines.columns else []


def type_settlement_lines(lines: DataFrame, dated_only: bool = True) -> DataFrame:
    """Repair, type and check the processor's file lines (dated files only).

    Every field is trimmed.  A decimal comma becomes a point
    (``amount_repaired``); a time without its trailing Z is read as UTC
    (``tz_repaired``); merchant codes are upper-cased (``merchant_repaired``
    when trimming or case changed them).  Rules, in order:
    NULL_TRANSACTION_ID, BAD_TRANSACTION_ID, BAD_AMOUNT, BAD_SETTLED_AT,
    BAD_CURRENCY, BAD_STATUS.  Raw text is kept in ``raw_*`` columns.
    With ``dated_only`` false, lines of undated files are typed too (with a
    null ``reference_date``).
    """
    base = (dated_lines(lines) if dated_only else with_file_date(lines)).select(
        "file_name",
        "reference_date",
        *feed_column(lines),
        *[F.col(c).alias(f"raw_{c}") for c in SETTLEMENT_FIELDS],
    )
    t = {c: F.trim(F.col(f"raw_{c}")) for c in SETTLEMENT_FIELDS}
    comma = t["amount"].rlike(COMMA_DECIMAL_PATTERN)
    amount_text = F.when(comma, F.regexp_replace(t["amount"], COMMA_DECIMAL_PATTERN, "$1.$2")).otherwise(
        t["amount"]
    )
    settled_ok = t["settled_at"].rlike(SETTLED_AT_PATTERN)
    settled = F.when(
        settled_ok,
        F.try_to_timestamp(F.regexp_replace(t["settled_at"], "Z$", ""), F.lit(SETTLED_AT_FORMAT)),
    )
    merchant = F.upper(t["merchant_id"])
    typed = base.select(
        "file_name",
        "reference_date",
        *feed_column(lines),
        *[f"raw_{c}" for c in SETTLEMENT_FIELDS],
        F.lower(t["transaction_id"]).alias("transaction_id"),
        merchant.alias("merchant_id"),
        F.when(amount_text.rlike(AMOUNT_PATTERN), amount_text.try_cast(MONEY)).alias("amount"),
        t["currency"].alias("currency"),
        settled.alias("settled_at"),
        t["processor_reference"].alias("processor_reference"),
        t["status"].alias("status"),
        is_true(comma).alias("amount_repaired"),
        is_true(settled_ok & ~t["settled_at"].endswith("Z")).alias("tz_repaired"),
        is_true(merchant != F.col("raw_merchant_id")).alias("merchant_repaired"),
    )
    tid = F.col("transaction_id")
    return typed.withColumn(
        "reasons",
        reasons(
            (tid.isNotNull(), "NULL_TRANSACTION_ID"),
            (tid.isNull() | is_payment_key(tid), "BAD_TRANSACTION_ID"),
            (F.col("amount").isNotNull(), "BAD_AMOUNT"),
            (F.col("settled_at").isNotNull(), "BAD_SETTLED_AT"),
            (F.col("currency").isin(CURRENCIES), "BAD_CURRENCY"),
            (F.col("status").isin(PROCESSOR_STATUSES), "BAD_STATUS"),
        ),
    )


FEED = "processor"
SETTLEMENT_COLUMNS = [
    "reference_date",
    "file_name",
    "transaction_id",
    "merchant_id",
    "amount",
    "currency",
    "settled_at",
    "processor_reference",
    "status",
    "amount_repaired",
    "tz_repaired",
    "merchant_repaired",
]


def collapse_lines(valid: DataFrame) -> DataFrame:
    """Identical valid lines of one file become one row with ``line_count``.

    The aggregation combines copies map-side before the shuffle, so even a
    line delivered millions of times crosses the network once per task.
    """
    return valid.groupBy(*SETTLEMENT_COLUMNS, *feed_column(valid)).agg(F.count(F.lit(1)).cast("int").alias("line_count"))
