"""Session settings and shared storage locations.

All business dates are UTC.  A session whose time zone is not UTC shifts
``to_date`` and the parsing of times that carry no offset, so every job entry
point pins the session time zone before it builds a plan.

Jobs that persist tables (daily runs, backfills, streams) write below the
shared folder the cluster names in ``spark.checkpoint.dir``; they never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every plan relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the cluster names none: a local temporary folder would not be
    visible to other executors and would not survive their loss.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; persistent jobs need a shared folder"
        )
    return path.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/paytally/{name}-{uuid.uuid4().hex[:12]}"
