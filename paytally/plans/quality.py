"""Data-quality gate: one verdict per check; broken contracts stop publication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import merchant_code
from paytally.plans.context import Inputs
from paytally.operators.reconcile import in_window
from paytally.operators.validate import dated_lines

ERROR = "ERROR"
WARN = "WARN"


class QualityGateError(RuntimeError):
    """Raised when an ERROR check fails; nothing is published."""


def _checks(df: DataFrame, **checks: tuple[str, Column, Column]) -> DataFrame:
    """One row per check, from a single pass over ``df``.

    Each check is its severity, its number of failures and the number of rows it reads.
    """
    totals = df.agg(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                failures.cast("bigint").alias("failures"),
                checked.cast("bigint").alias("checked_rows"),
                F.lit(severity).alias("severity"),
            ).alias(name)
            for name, (severity, failures, checked) in checks.items()
        ]
    )
    return totals.select(F.inline(F.array(*checks)))


def quality_checks(inputs: Inputs) -> list[DataFrame]:
    """All checks, with one aggregate for each table or join that they read."""
    n = F.count(F.lit(1))
    rejected = F.size("reasons") > 0

    def repaired(flag: str) -> tuple[str, Column, Column]:
        return WARN, F.count_if(~rejected & F.col(flag)), F.count_if(~rejected)

    file_counts = dated_lines(inputs.settlement_lines).groupBy("file_name").agg(n.alias("file_lines"))
    final_runs = inputs.runs_current.filter("is_final").join(file_counts, "file_name", "left")
    ties = F.col("total_transactions").eqNullSafe(F.coalesce("file_lines", F.lit(0)))

    # Merchant codes are unique in the register, so each payment keeps one row.
    codes = inputs.merchants.select(F.col("merchant_id").alias("m_code"))
    payments = inputs.payments.select("transaction_id", "merchant_id")
    named = F.col("merchant_id").isNotNull()
    keys = (
        payments.join(codes, merchant_code(payments["merchant_id"]) == codes["m_code"], "left")
        .groupBy("transaction_id")
        .agg(n.alias("rows"), F.count_if(~named).alias("unnamed"), F.count_if(named & F.col("m_code").isNull()).alias("unknown"))
    )

    # Payments are unique per key, so each distinct line keeps one row.
    held = inputs.payments.select(
        F.col("transaction_id").alias("i_tid"),
        F.to_date("created_at").alias("i_created"),
        F.col("amount").alias("i_amount"),
        F.col("currency").alias("i_currency"),
        merchant_code("merchant_id").alias("i_merchant"),
    )
    lines = inputs.lines.join(held, F.col("transaction_id") == F.col("i_tid"), "left")
    paired = in_window(F.col("reference_date"), F.col("i_created")) & F.col("i_amount").isNotNull() & F.col("amount").isNotNull()
    agrees = merchant_code("merchant_id").eqNullSafe(F.col("i_merchant")) & F.col("currency").eqNullSafe(F.col("i_currency"))
    orphan = (F.col("status") == "REVERSED") & F.col("i_tid").isNull()
    return [
        _checks(inputs.txn_typed, rejected_internal_rows=(ERROR, F.count_if(rejected), n)),
        _checks(
            inputs.lines_typed,
            rejected_file_lines=(ERROR, F.count_if(rejected), n),
            amount_repairs=repaired("amount_repaired"),
            timezone_repairs=repaired("tz_repaired"),
            merchant_repairs=repaired("merchant_repaired"),
        ),
        _checks(final_runs, declared_total_gap=(ERROR, F.count_if(~ties), n)),
        _checks(
            keys,
            duplicate_keys_after_dedup=(ERROR, F.count_if(F.col("rows") > 1), F.sum("rows")),
            unknown_merchants=(WARN, F.sum("unknown"), F.sum("rows")),
            null_internal_merchants=(WARN, F.sum("unnamed"), F.sum("rows")),
        ),
        _checks(
            lines,
            duplicate_lines=(WARN, F.sum(F.col("line_count") - 1), F.sum("line_count")),
            orphan_reversals=(WARN, F.count_if(orphan), n),
            attribute_conflicts=(WARN, F.count_if(paired & ~agrees), F.count_if(paired)),
        ),
    ]


def quality_gate(inputs: Inputs) -> DataFrame:
    """One row per check with failures, rate, severity and verdict."""
    checks = quality_checks(inputs)
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    verdict = (
        F.when((F.col("severity") == ERROR) & (F.col("failures") > 0), F.lit("FAIL"))
        .when(F.col("failures") > 0, F.lit("WARN"))
        .otherwise(F.lit("PASS"))
    )
    return out.select(
        "check_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.coalesce("checked_rows", F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(
            F.try_divide(F.col("failures").cast("double"), F.col("checked_rows").cast("double")), F.lit(0.0)
        ).alias("rate"),
        "severity",
        verdict.alias("verdict"),
    )


def record_gate(inputs: Inputs, results_path: str) -> DataFrame:
    """Evaluate the gate and append this run's verdicts to ``results_path``.

    The verdict table is a dozen rows, so it is collected once and written
    from the driver; the returned frame holds exactly what was stored.
    """
    gate = quality_gate(inputs).withColumn("checked_at", F.current_timestamp())
    stored = inputs.spark.createDataFrame(gate.collect(), gate.schema)
    stored.coalesce(1).write.mode("append").parquet(results_path)
    return stored


def gate_and_publish(inputs: Inputs, results_path: str, publish: Callable[[], None]) -> DataFrame:
    """Evaluate the gate, store its verdicts, and publish only if no ERROR check fails."""
    stored = record_gate(inputs, results_path)
    rows = stored.collect()
    failed = [r["check_name"] for r in rows if r["verdict"] == "FAIL"]
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(failed))
    publish()
    return stored
