"""The processor's daily CSV files: reading by header name, writing per date.

Files are UTF-8, comma separated, with a header; fields holding a comma or a
quote are double-quoted and quotes inside are doubled.  Every field is read
as text and typed later, because a typed CSV read silently turns ``152,30``
into 15230 and binds columns by position, not by name.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.functions.columns import DATED_FILE_PATTERN
from paytally.schemas import SETTLEMENT_FIELDS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false", "encoding": "UTF-8"}
# A date taken from a folder such as reference_date=2026-03-15.
DATE_DIR_PATTERN = r"reference_date=(\d{4}-\d{2}-\d{2})/"


def _file_name_column() -> F.Column:
    """``settlement_YYYY-MM-DD.csv`` of the file, or of its date folder."""
    name = F.col("_metadata.file_name")
    path = F.col("_metadata.file_path")
    day = F.regexp_extract(path, DATE_DIR_PATTERN, 1)
    return F.when(name.rlike(DATED_FILE_PATTERN), name).when(
        day != "", F.concat(F.lit("settlement_"), day, F.lit(".csv"))
    ).otherwise(name)


def _header_names(line: str) -> list[str]:
    """Column names of a header line, without quotes, blanks and byte-order mark."""
    return [name.strip() for name in next(csv.reader([line.lstrip("\ufeff")]), [])]


def scan_settlement_csv(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """Read settlement CSV files as text lines with ``file_name``.

    Columns are bound by header name, in any order and case; further columns
    are ignored and missing ones are null.  The first line of each file is
    found with one distributed pass (one row per file), and files of one
    layout are read together.  A header-only file yields no rows.  A file
    whose header names none of ``fields`` raises an error.
    """
    fields = fields or SETTLEMENT_FIELDS
    first_block = spark.read.text(path).filter("_metadata.file_block_start = 0")
    headers = (
        first_block.select("value", F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("at"))
        .groupBy("file_path")
        .agg(F.min_by("value", "at").alias("header"))
        .collect()
    )
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in headers:
        names = tuple(name.lower() for name in _header_names(r["header"]))
        if not set(names) & {f.lower() for f in fields}:
            raise ValueError(f"no known column in the header of {r['file_path']}: {r['header'][:200]!r}")
        layouts.setdefault(names, []).append(r["file_path"])
    schema = T.StructType([T.StructField("file_name", T.StringType())] + [T.StructField(c, T.StringType()) for c in fields])
    out = spark.createDataFrame([], schema)
    for names, files in layouts.items():
        columns = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        df = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(columns).csv(files)
        out = out.unionByName(
            df.select(
                _file_name_column().alias("file_name"),
                *[(F.col(f"_{names.index(c.lower())}") if c.lower() in names else F.lit(None).cast("string")).alias(c) for c in fields],
            )
        )
    return out


def sink_daily_csv(lines: DataFrame, path: str) -> None:
    """Write text lines as header-carrying CSV files in one folder per ``reference_date``.

    Rows are gathered by date first; adaptive execution splits large dates
    among several tasks and merges small ones, so the number of files follows
    the size of each date.
    """
    (
        lines.hint("rebalance", F.col("reference_date"))
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .partitionBy("reference_date")
        .csv(path)
    )
