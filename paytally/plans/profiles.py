"""Load and extract profiles: row counts, defect counts, CDC balance and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import DATED_FILE_PATTERN, money_text
from paytally.operators.validate import dated_lines, type_settlement_lines
from paytally.plans.context import Inputs
from paytally.plans.marts import nearest_rank_percentiles
from paytally.schemas import MONEY_SUM, SETTLEMENT_FIELDS

SOURCE_TABLES = ["txn_log_v1", "txn_log_v2", "settlement_lines", "recon_runs", "recon_results", "merchant_log"]


def table_row_counts(inputs: Inputs) -> DataFrame:
    """Raw rows per source table; files and dated files for the line feed."""
    parts = []
    for name in SOURCE_TABLES:
        df = inputs.raw(name)
        if name == "settlement_lines":
            agg = df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("file_name").alias("files"),
                F.countDistinct(F.when(F.col("file_name").rlike(DATED_FILE_PATTERN), F.col("file_name"))).alias(
                    "dated_files"
                ),
            )
        else:
            agg = df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.lit(None).cast("bigint").alias("files"),
                F.lit(None).cast("bigint").alias("dated_files"),
            )
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows", "files", "dated_files"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dirty_data_profile(inputs: Inputs) -> DataFrame:
    """One count per kind of dirty value in the raw internal rows and file lines."""
    raw_lines = dated_lines(inputs.settlement_lines)
    m = F.col("merchant_id")
    line_counts = raw_lines.agg(
        F.count_if(~F.col("settled_at").endswith("Z")).alias("missing_z"),
        F.count_if(F.col("amount").contains(",")).alias("comma_decimal"),
        F.count_if(m != F.upper(m)).alias("lowercase_merchant"),
        F.count_if(m != F.trim(m)).alias("padded_merchant"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_file_transaction_id"),
    )
    per_file = raw_lines.groupBy("file_name", *SETTLEMENT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    dup = per_file.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_lines"))
    log = inputs.txn_log
    null_merchant = log.agg(F.count_if(F.col("merchant_id").isNull()).alias("null_internal_merchant"))
    replayed = (
        log.filter(F.col("Op") == "I")
        .groupBy("transaction_id")
        .agg(F.countDistinct("id").alias("ids"))
        .agg(F.count_if(F.col("ids") > 1).alias("replayed_keys"))
    )

    def melt(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names])).alias("m")
        ).select("m.*")

    return (
        melt(line_counts, ["missing_z", "comma_decimal", "lowercase_merchant", "padded_merchant", "null_file_transaction_id"])
        .unionByName(melt(null_merchant, ["null_internal_merchant"]))
        .unionByName(melt(replayed, ["replayed_keys"]))
        .unionByName(melt(dup, ["duplicate_lines"]))
    )


def cdc_op_balance(inputs: Inputs) -> DataFrame:
    """Events per operation per change log, and whether inserts balance updates."""
    tables = {
        "txn_log": inputs.txn_log.select("id", "Op"),
        "recon_runs": inputs.raw("recon_runs").select("id", "Op"),
        "recon_results": inputs.raw("recon_results").select("id", "Op"),
        "merchant_log": inputs.raw("merchant_log").select("id", "Op"),
    }
    out = None
    for name, df in tables.items():
        per_op = df.groupBy("Op").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_keys"))
        per_op = per_op.select(F.lit(name).alias("table_name"), "Op", "rows", "distinct_keys", F.lit(None).cast("boolean").alias("balanced"))
        total = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("distinct_keys"),
            F.count_if(F.col("Op") == "I").alias("ins"),
            F.count_if(F.col("Op") == "U").alias("upd"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit("ALL").alias("Op"),
            "rows",
            "distinct_keys",
            ((F.col("ins") == F.col("upd")) & (F.col("ins") > 0)).alias("balanced"),
        )
        part = per_op.unionByName(total)
        out = part if out is None else out.unionByName(part)
    return out


def cdc_extract_lag(inputs: Inputs) -> DataFrame:
    """Per change date and operation: how long changes took to reach the log."""
    rows = inputs.txn_valid.drop("batch", "raw_transaction_id", "raw_timestamp", "reasons").dropDuplicates()
    since = F.when(F.col("Op") == "I", F.col("created_at")).otherwise(F.col("updated_at"))
    lag = (F.unix_timestamp("_ts") - F.unix_timestamp(since)).cast("bigint")
    rows = rows.select(
        F.to_date("_ts").alias("change_date"),
        "Op",
        lag.alias("lag"),
        (F.col("updated_at") > F.col("_ts")).alias("ahead"),
    ).withColumn("grp", F.struct("change_date", "Op"))
    counts = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("changes"), F.max("lag").alias("max_lag_seconds"), F.count_if("ahead").alias("ahead"))
    med = nearest_rank_percentiles(rows, "grp", F.col("lag"), F.col("lag"), {"median": 50})
    return counts.join(med.select("grp", "median"), "grp", "left").select(
        F.col("grp.change_date").alias("change_date"),
        F.col("grp.Op").alias("Op"),
        "changes",
        "max_lag_seconds",
        F.col("median").cast("bigint").alias("median_lag_seconds"),
        "ahead",
    )


def settlement_file_manifest(inputs: Inputs) -> DataFrame:
    """Per received file: lines, valid, rejected and repaired lines, time range, totals.

    The undated copy of the latest file is listed but not validated: all its
    lines count as valid.
    """
    typed = type_settlement_lines(inputs.settlement_lines, dated_only=False)
    undated = F.col("reference_date").isNull()
    rejected = ~undated & (F.size("reasons") > 0)
    valid = ~rejected
    repaired = F.col("amount_repaired") | F.col("tz_repaired") | F.col("merchant_repaired")
    z = F.lit(0).cast(MONEY_SUM)
    return typed.groupBy("file_name").agg(
        F.first("reference_date", ignorenulls=True).alias("reference_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(valid & repaired).alias("repaired"),
        F.min(F.when(valid, F.col("settled_at"))).alias("first_settled"),
        F.max(F.when(valid, F.col("settled_at"))).alias("last_settled"),
        F.coalesce(F.sum(F.when(valid & (F.col("status") == "SETTLED"), F.col("amount"))), z).cast(MONEY_SUM).alias("settled_amount"),
        F.coalesce(F.sum(F.when(valid & (F.col("status") == "REVERSED"), F.col("amount"))), z).cast(MONEY_SUM).alias("reversed_amount"),
    )


def fingerprint(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Order-independent checksum per group.

    Each row's columns (decimals with two places, null as empty) are joined
    by ``|``; the first 15 hex digits of the MD5 become an integer, summed as
    decimal(38,0).  Equal multisets of rows give equal fingerprints whatever
    the order or partitioning, and the sum combines map-side.
    """
    def text(c: str) -> F.Column:
        t = df.schema[c].dataType.typeName()
        if t == "decimal":
            return money_text(c)
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    row = F.concat_ws("|", *[text(c) for c in cols])
    h = F.conv(F.substring(F.md5(row), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(h).cast("decimal(38,0)").alias("fingerprint"))


def dataset_fingerprint(inputs: Inputs) -> DataFrame:
    return fingerprint(
        inputs.ledger,
        ["transaction_id", "processor_reference", "category", "internal_amount", "processor_amount"],
        ["reference_date"],
    )
