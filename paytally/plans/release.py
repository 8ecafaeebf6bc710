"""Tables that are published together, in a store that keeps every release.

A release is written into a folder of its own.  Only when all its tables are complete does a marker
make it visible, in one step, so readers never see tables of different runs.  A run that stops half way
leaves no marker and changes nothing for them; its retry starts a new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paytally.plans import marts
from paytally.plans.context import Inputs
from paytally.plans.quality import QualityGateError, gate_and_publish
from paytally.sources.sinks import file_system, passing_folder

RELEASED, REFUSED, STARTED = "RELEASED", "REFUSED", "STARTED"
Table = Callable[[Inputs, dict[str, DataFrame]], DataFrame]

# Each table is made from the inputs and from the tables before it, as already written.
LEDGER_TABLES: dict[str, Table] = {
    "reconciliation_ledger": lambda inputs, done: inputs.ledger,
    "ops_daily_health": lambda inputs, done: marts.daily_health(done["reconciliation_ledger"]),
    "cfo_daily_volume": lambda inputs, done: marts.cfo_daily_volume(inputs),
}


class ReleaseStore:
    """Releases below ``root``: tables in ``releases/``, markers in ``visible/``, a log of runs in ``runs/``.

    One job may publish at a time; any number may read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def releases(self) -> list[str]:
        """Names of the visible releases, oldest first."""
        fs, folder = file_system(self.spark, f"{self.root}/visible")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def read(self, table: str, release: str | None = None) -> DataFrame:
        """A table of a release, by default of the latest one."""
        return self.spark.read.parquet(f"{self.root}/releases/{release or self.releases()[-1]}/{table}")

    def write(self, label: str, inputs: Inputs, tables: dict[str, Table]) -> str:
        """Write all tables, then make them visible together."""
        release = f"{len(self.releases()) + 1:08d}.{label}.{uuid.uuid4().hex[:8]}"
        done: dict[str, DataFrame] = {}
        for name, table in tables.items():
            table(inputs, done).write.parquet(f"{self.root}/releases/{release}/{name}")
            done[name] = self.read(name, release)
        fs, marker = file_system(self.spark, f"{self.root}/visible/{release}")
        fs.mkdirs(marker)
        return release

    def log(self, label: str, outcome: str, release: str | None = None) -> None:
        row = (label, outcome, release, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], "label string, outcome string, release string, at timestamp").coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def runs(self) -> DataFrame:
        """Every start and outcome of a run; a run that died has no outcome."""
        return self.spark.read.parquet(f"{self.root}/runs")


def publish_release(inputs: Inputs, root: str, label: str, tables: dict[str, Table] | None = None) -> str:
    """Check the inputs, and release all ``tables`` unless an ERROR check fails.

    ``label`` names the run, for example by its date, and holds no dot.  Returns RELEASED or REFUSED.
    The verdicts of each run are kept in ``checks/<label>``.
    """
    store, released = ReleaseStore(inputs.spark, root), []
    store.log(label, STARTED)
    try:
        # The checks and every table read the same payments and lines, so these are made once.
        with passing_folder(inputs.spark, store.root) as folder:
            night = inputs.stored_in(folder)
            gate_and_publish(night, f"{root}/checks/{label}", lambda: released.append(store.write(label, night, tables or LEDGER_TABLES)))
    except QualityGateError:
        store.log(label, REFUSED)
        return REFUSED
    store.log(label, RELEASED, released[0])
    return RELEASED
