"""The reconciliation service's recorded verdicts: standing results, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import cdc_time, merchant_code, money_from_double, payment_key
from paytally.plans.context import Inputs
from paytally.schemas import CATEGORIES, UNRECONCILED_INTERNAL, UNRECONCILED_PROCESSOR


def recorded_results_current(results: DataFrame, runs_current: DataFrame) -> DataFrame:
    """Results of each date's final run; superseded or unknown runs left out.

    The run table holds one row per run, so the join is keyed on ``run_id``
    and never multiplies results.
    """
    final = runs_current.filter("is_final").select("run_id", "reference_date")
    return results.join(final, "run_id", "inner").select(
        F.col("id").alias("result_id"),
        "run_id",
        "reference_date",
        "transaction_id",
        "merchant_id",
        "category",
        money_from_double("internal_amount").alias("internal_amount"),
        money_from_double("processor_amount").alias("processor_amount"),
        money_from_double("difference").alias("difference"),
        cdc_time("created_at").alias("created_at"),
    )


def recorded_current(inputs: Inputs) -> DataFrame:
    return inputs.recorded_current


def misfiled_processor_results(inputs: Inputs) -> DataFrame:
    """Recorded UNRECONCILED_PROCESSOR verdicts whose payment exists internally."""
    rec = inputs.recorded_current.filter(F.col("category") == UNRECONCILED_PROCESSOR).withColumn(
        "tid", payment_key("transaction_id")
    )
    pay = inputs.payments.select(
        F.col("transaction_id").alias("tid"),
        F.col("created_at").alias("internal_created_at"),
        F.col("amount").alias("internal_amount_p"),
    )
    return rec.join(pay, "tid", "inner").select(
        "result_id",
        "reference_date",
        "transaction_id",
        "processor_amount",
        "internal_created_at",
        F.col("internal_amount_p").alias("internal_amount"),
    )


def reconciliation_fact(inputs: Inputs) -> DataFrame:
    """Standing results joined to their final run and to the current merchant.

    Unknown merchants are kept with null attributes and ``merchant_known``
    false.  The merchant dimension holds one row per code.
    """
    rec = inputs.recorded_current
    runs = inputs.runs_current.select(
        "run_id", "file_name", F.col("status").alias("run_status")
    )
    merchants = inputs.merchants.select(
        F.col("merchant_id").alias("m_code"), "trade_name", "legal_name", "primary_cnae"
    )
    return (
        rec.join(runs, "run_id", "left")
        .join(merchants, merchant_code(rec["merchant_id"]) == F.col("m_code"), "left")
        .select(
            "result_id",
            "run_id",
            "reference_date",
            "file_name",
            "run_status",
            "transaction_id",
            "merchant_id",
            "trade_name",
            "legal_name",
            "primary_cnae",
            F.col("m_code").isNotNull().alias("merchant_known"),
            "category",
            "internal_amount",
            "processor_amount",
            "difference",
            "created_at",
        )
    )


def _category_sets(df: DataFrame, name: str) -> DataFrame:
    return (
        df.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_set("category")).alias(name))
    )


def recorded_results_audit(inputs: Inputs) -> DataFrame:
    """Compare standing verdicts with the recomputed ledger, per payment.

    Each side is reduced to its set of categories per payment before one full
    outer join on the key; sets are bounded by the four categories.
    """
    from paytally.plans.exceptions import late_settlements

    recorded = _category_sets(
        inputs.recorded_current.withColumn("transaction_id", payment_key("transaction_id")), "rec"
    )
    recomputed = _category_sets(inputs.ledger, "cmp")
    late = late_settlements(inputs).select("transaction_id").distinct().withColumn("is_late", F.lit(True))
    both = recorded.join(recomputed, "transaction_id", "full_outer").join(late, "transaction_id", "left")
    status = (
        F.when(F.col("rec").isNull(), F.lit("NOT_RECORDED"))
        .when(F.col("cmp").isNull(), F.lit("NOT_RECOMPUTED"))
        .when(F.col("rec") == F.col("cmp"), F.lit("AGREES"))
        .when(
            F.array_contains("cmp", UNRECONCILED_PROCESSOR)
            & F.array_contains("cmp", UNRECONCILED_INTERNAL)
            & F.coalesce("is_late", F.lit(False)),
            F.lit("LATE"),
        )
        .otherwise(F.lit("DIFFERS"))
    )
    return both.select(
        "transaction_id",
        F.array_join("rec", ",").alias("recorded_categories"),
        F.array_join("cmp", ",").alias("recomputed_categories"),
        status.alias("audit_status"),
    )


def category_distribution(inputs: Inputs) -> DataFrame:
    """Count and share of each category, recorded and recomputed, zeros included."""
    spark = inputs.spark
    counts = (
        inputs.recorded_current.select(F.lit("RECORDED").alias("source"), "category")
        .unionByName(inputs.ledger.select(F.lit("LEDGER").alias("source"), "category"))
        .groupBy("source", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.createDataFrame(
        [(s, c) for s in ("RECORDED", "LEDGER") for c in CATEGORIES], "source string, category string"
    )
    totals = counts.groupBy("source").agg(F.sum("rows").alias("total"))
    return (
        grid.join(counts, ["source", "category"], "left")
        .join(totals, "source", "left")
        .select(
            "source",
            "category",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(
                F.round(F.try_divide(F.col("rows").cast("double"), F.col("total").cast("double")), 6),
                F.lit(0.0),
            ).alias("share"),
        )
    )
