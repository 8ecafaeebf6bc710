"""Lazily built typed tables shared by the jobs of one session.

:class:`Inputs` reads the raw sources from one folder and exposes the typed,
validated and reduced tables as DataFrames.  Nothing is computed until an
action runs; each property builds its plan once per :class:`Inputs`, so jobs
that share an intermediate share its plan (and Spark reuses identical
exchanges within one query).
"""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import reconcile, validate
from paytally.schemas import LEDGER_COLUMNS
from paytally.session import prepare
from paytally.sources.csv_files import scan_settlement_csv
from paytally.sources.tables import scan_table, scan_txn_batches


class Inputs:
    """The raw sources of one folder and the typed tables derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = prepare(spark)
        self.base_dir = base_dir.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.base_dir, name)

    # -- internal payments ------------------------------------------------

    @cached_property
    def txn_log(self) -> DataFrame:
        """Both extract batches, every row, with ``batch`` 1 or 2."""
        return scan_txn_batches(self.spark, self.base_dir)

    @cached_property
    def txn_typed(self) -> DataFrame:
        return validate.type_internal_log(self.txn_log)

    @cached_property
    def txn_valid(self) -> DataFrame:
        return validate.split_valid(self.txn_typed)[0]

    @cached_property
    def txn_rejected(self) -> DataFrame:
        return validate.split_valid(self.txn_typed)[1]

    @cached_property
    def payments(self) -> DataFrame:
        from paytally.plans.ingest import reduce_internal

        return reduce_internal(self.txn_valid)

    # -- processor lines --------------------------------------------------

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return self.raw("settlement_lines")

    @cached_property
    def lines_typed(self) -> DataFrame:
        return validate.type_settlement_lines(self.settlement_lines)

    @cached_property
    def lines_valid_raw(self) -> DataFrame:
        """Valid lines, one row per line delivered (copies kept)."""
        return validate.split_valid(self.lines_typed)[0]

    @cached_property
    def lines_rejected(self) -> DataFrame:
        return validate.split_valid(self.lines_typed)[1]

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct valid lines with ``line_count``."""
        return validate.collapse_lines(self.lines_valid_raw)

    # -- reconciliation ---------------------------------------------------

    @cached_property
    def as_of_date(self):
        """Latest business date among the valid lines, as a scalar subquery.

        Taken over the valid lines before copies collapse: the same value,
        without the shuffle the collapse needs.
        """
        return self.lines_valid_raw.select(F.max("reference_date")).scalar()

    @cached_property
    def first_file_date(self):
        """Earliest business date among the valid lines, as a scalar subquery."""
        return self.lines_valid_raw.select(F.min("reference_date")).scalar()

    @cached_property
    def ledger_wide(self) -> DataFrame:
        """The ledger with each side's own merchant and currency kept."""
        return reconcile.reconcile_ledger(self.payments, self.lines, self.as_of_date, wide=True)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.ledger_wide.select(*LEDGER_COLUMNS)

    @cached_property
    def file_dates(self) -> DataFrame:
        """One row per business date that has a dated file with valid lines."""
        return self.lines.select("reference_date").distinct()

    def stored_in(self, folder: str) -> Inputs:
        """These inputs with typed payments and lines written below ``folder`` and read from there.

        Several results made from them then share the work of typing and reducing both.
        """
        stored = copy.copy(self)
        for name in ("ledger_wide", "ledger", "file_dates"):
            vars(stored).pop(name, None)
        for name in ("payments", "lines"):
            getattr(self, name).write.parquet(f"{folder}/{name}")
            vars(stored)[name] = self.spark.read.parquet(f"{folder}/{name}")
        return stored

    # -- runs, results, merchants -----------------------------------------

    @cached_property
    def runs_current(self) -> DataFrame:
        from paytally.plans.runs import run_log_current

        return run_log_current(self.raw("recon_runs"))

    @cached_property
    def recorded_current(self) -> DataFrame:
        from paytally.plans.recorded import recorded_results_current

        return recorded_results_current(self.raw("recon_results"), self.runs_current)

    @cached_property
    def merchant_log_typed(self) -> DataFrame:
        from paytally.plans.merchants import type_merchant_log

        return type_merchant_log(self.raw("merchant_log"))

    @cached_property
    def merchants(self) -> DataFrame:
        from paytally.plans.merchants import merchant_dimension

        return merchant_dimension(self.merchant_log_typed)

    @cached_property
    def merchant_history(self) -> DataFrame:
        from paytally.plans.merchants import merchant_history

        return merchant_history(self.merchant_log_typed)


class CsvInputs(Inputs):
    """Inputs whose file lines come from a folder of the processor's CSV files."""

    def __init__(self, spark: SparkSession, base_dir: str, csv_folder: str):
        super().__init__(spark, base_dir)
        self.csv_folder = csv_folder

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return scan_settlement_csv(self.spark, self.csv_folder)


class PublishedInputs(Inputs):
    """Inputs whose typed payments and lines come from published tables.

    ``root`` holds ``payments/`` (partitioned by ``created_date``) and
    ``settlement_lines/`` (partitioned by ``reference_date``) as written by
    :mod:`paytally.plans.publish`.  Filters on business or creation dates
    then prune partitions instead of re-deriving current state from the
    change logs; the other sources still come from ``base_dir``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        super().__init__(spark, base_dir)
        self.root = root.rstrip("/")

    @cached_property
    def payments(self) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/payments").parquet(f"{self.root}/payments")

    @cached_property
    def lines(self) -> DataFrame:
        path = f"{self.root}/settlement_lines"
        return self.spark.read.option("basePath", path).parquet(path)

    @cached_property
    def as_of_date(self):
        return self.lines.select(F.max("reference_date")).scalar()

    @cached_property
    def first_file_date(self):
        return self.lines.select(F.min("reference_date")).scalar()
