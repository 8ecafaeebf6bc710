"""Writers of published tables.

Tables are Snappy Parquet folders partitioned by a date column.  Reruns
replace whole date partitions, so a retry or a rerun never duplicates rows.
The replacement of several partitions is not atomic for concurrent readers:
a reader may briefly see some dates replaced and others not yet.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sink_parquet(df: DataFrame, path: str, schema: StructType | None = None, partition_by: str | None = None) -> None:
    """Replace a table with ``df`` (coerced to ``schema`` when given)."""
    if schema is not None:
        df = df.to(schema)
    if partition_by:
        df = clustered(df, partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def clustered(df: DataFrame, part_col: str) -> DataFrame:
    """``df`` gathered by partition value, so each value gets few files of a good size.

    Adaptive execution splits values with much data among tasks and merges small ones.
    """
    return df.hint("rebalance", F.col(part_col))


def replace_partitions(
    df: DataFrame,
    path: str,
    part_col: str,
    values: Iterable[dt.date] | None = None,
) -> set[dt.date]:
    """Make the stored partitions ``values`` of ``part_col`` hold exactly ``df``'s rows.

    ``df`` must only hold rows whose partition value is in ``values``; with
    ``values`` None, the partitions ``df`` has rows for are replaced.  One
    write with dynamic partition overwrite replaces every partition that has
    rows; an observation taken during that same write reports which values
    had rows, and each remaining value is overwritten with an empty partition
    so no stale rows survive.  Returns the values that had rows.
    """
    obs = Observation(f"written_{part_col}")
    observed = clustered(df, part_col).observe(obs, F.collect_set(part_col).alias("parts"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(part_col)
        .parquet(path)
    )
    present = set(obs.get["parts"] or [])
    if values is None:
        return present
    values = set(values)
    unexpected = present - values
    if unexpected:
        raise ValueError(f"rows outside the partitions being replaced: {sorted(unexpected)[:5]}")
    _empty_partitions(df, path, part_col, values - present)
    return present


def _empty_partitions(df: DataFrame, path: str, part_col: str, values: set[dt.date]) -> None:
    """Leave each of these partitions stored, without rows."""
    spark = df.sparkSession
    stored = stored_partitions(spark, path, part_col)
    fields = [f for f in df.schema.fields if f.name != part_col]
    nothing = spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    fs, root = file_system(spark, path)
    for v in sorted(values):
        folder = f"{part_col}={v.isoformat()}"
        if v in stored:
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")
        else:
            fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, folder))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a date-partitioned table with its declared schema (partition column included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@contextmanager
def passing_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder below ``root`` for tables that one run reads several times; deleted at its end."""
    path = f"{root}/passing-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def stored_partitions(spark: SparkSession, path: str, part_col: str) -> set[dt.date]:
    """Partition values present in a stored table (from the folder listing)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return set()
    out = set()
    prefix = f"{part_col}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.add(dt.date.fromisoformat(name[len(prefix):]))
    return out
