"""Scans of the raw Parquet change logs and file-line tables.

Every raw table is read with its declared schema, so a reader never infers a
narrower schema from one batch and drops a column the other batch carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.schemas import RAW_SCHEMAS, TXN_LOG


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_cdc_parquet(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Read one change log (one or many files) with a declared schema."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).parquet(*paths)


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw source table by its name."""
    return scan_cdc_parquet(spark, table_path(base_dir, name), RAW_SCHEMAS[name])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates.

    Columns one batch lacks are null in its rows.
    """
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def scan_txn_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both internal extract batches as one table with a ``batch`` column (1 or 2).

    The old batch has no ``payment_method``; reading it with the superset
    schema yields null there.
    """
    cols = [f.name for f in TXN_LOG.fields]
    v1 = scan_cdc_parquet(spark, table_path(base_dir, "txn_log_v1"), TXN_LOG)
    v2 = scan_cdc_parquet(spark, table_path(base_dir, "txn_log_v2"), TXN_LOG)
    return union_batches(
        v1.select(F.lit(1).alias("batch"), *cols),
        v2.select(F.lit(2).alias("batch"), *cols),
    )
