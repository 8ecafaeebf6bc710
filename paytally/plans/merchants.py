"""Merchant register: current dimension, type-2 history, as-of attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import cdc_time, merchant_code, month_of, safe_rate
from paytally.operators.cdc import cdc_current_state, cdc_history
from paytally.operators.joins import as_of_join
from paytally.plans.context import Inputs
from paytally.schemas import MATCHED, MONEY_SUM

DIMENSION_COLUMNS = [
    "merchant_id",
    "id",
    "legal_name",
    "trade_name",
    "document",
    "document_valid",
    "primary_cnae",
    "created_at",
    "updated_at",
]

# Order among changes of one row id at the same instant and operation.
REGISTER_TIEBREAK = ["updated_at", "trade_name", "legal_name", "primary_cnae"]


def type_merchant_log(log: DataFrame) -> DataFrame:
    return log.select(
        "id",
        merchant_code("merchant_id").alias("merchant_id"),
        "legal_name",
        "trade_name",
        F.col("document").alias("raw_document"),
        "primary_cnae",
        cdc_time("created_at").alias("created_at"),
        cdc_time("updated_at").alias("updated_at"),
        "Op",
        cdc_time("_timestamp").alias("_ts"),
    )


def merchant_dimension(typed: DataFrame) -> DataFrame:
    """One current row per merchant code; the lower id wins a shared code.

    ``document`` keeps only its digits; ``document_valid`` means exactly 14.
    """
    current = cdc_current_state(typed, ["id"], ts="_ts", op="Op", tiebreak=REGISTER_TIEBREAK)
    digits = F.regexp_replace("raw_document", r"[^0-9]", "")
    rows = current.filter(F.col("merchant_id").isNotNull()).select(
        "merchant_id",
        F.struct(
            "id",
            "legal_name",
            "trade_name",
            digits.alias("document"),
            F.coalesce(F.length(digits) == 14, F.lit(False)).alias("document_valid"),
            "primary_cnae",
            "created_at",
            "updated_at",
        ).alias("_row"),
        "id",
    )
    # Lowest id per code: an aggregation combined map-side, so a code shared
    # by many row ids never lands whole on one task.
    return rows.groupBy("merchant_id").agg(F.min_by("_row", "id").alias("_row")).select("merchant_id", "_row.*")


def merchant_history(typed: DataFrame) -> DataFrame:
    """Type-2 versions of each merchant row id."""
    hist = cdc_history(typed, ["id"], ts="_ts", op="Op")
    return hist.select(
        "id",
        "valid_from",
        "valid_to",
        "is_current",
        "merchant_id",
        "legal_name",
        "trade_name",
        F.col("raw_document").alias("document"),
        "primary_cnae",
    )


def merchant_dimension_build(inputs: Inputs) -> DataFrame:
    return inputs.merchants.select(*DIMENSION_COLUMNS)


def merchant_history_versions(inputs: Inputs) -> DataFrame:
    return inputs.merchant_history


def merchant_as_of(inputs: Inputs) -> DataFrame:
    """Each ledger row with the merchant version in force at creation.

    Lines without an internal side are looked up at ``settled_at``.
    """
    ledger = inputs.ledger
    ts = F.coalesce("created_at", "settled_at")
    joined = as_of_join(
        ledger.select("reference_date", "transaction_id", "processor_reference", "category", "merchant_id", "created_at", "settled_at"),
        inputs.merchant_history,
        "merchant_id",
        ts,
        ["trade_name", "primary_cnae"],
    )
    return joined.select(
        "reference_date",
        "transaction_id",
        "processor_reference",
        "category",
        "merchant_id",
        F.col("valid_from").alias("version_valid_from"),
        "trade_name",
        "primary_cnae",
        "version_found",
    )


def industry_discrepancy_rollup(inputs: Inputs) -> DataFrame:
    """Discrepancy counts and rate per industry code and month."""
    rows = merchant_as_of(inputs).withColumn("cnae", F.coalesce("primary_cnae", F.lit("UNKNOWN")))
    agg = rows.groupBy("cnae", month_of("reference_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("category") == MATCHED).alias("matched"),
        F.countDistinct("merchant_id").alias("merchants"),
    )
    return agg.select(
        "cnae",
        "month",
        "rows",
        "matched",
        safe_rate(F.col("rows") - F.col("matched"), F.col("rows")).alias("discrepancy_rate"),
        "merchants",
    )


def unknown_merchant_payments(inputs: Inputs) -> DataFrame:
    """Payments whose merchant code is not in the current register, per code."""
    codes = inputs.merchants.select("merchant_id")
    pay = inputs.payments.filter(F.col("merchant_id").isNotNull()).withColumn(
        "merchant_id", merchant_code("merchant_id")
    )
    return (
        pay.join(codes, "merchant_id", "left_anti")
        .groupBy("merchant_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(MONEY_SUM).alias("amount"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
    )
