"""paytally: payment reconciliation and analytics on Spark.

The library reads an internal payment database's change-data-capture extracts
and a payment processor's daily settlement files, repairs or quarantines dirty
rows, matches both sides with exact decimal arithmetic inside an eight-date
window, and publishes rerunnable tables for operations, finance and compliance.

Every job is a function from DataFrames to DataFrames (or a writer of a
partitioned table); Catalyst plans the work.  Entry points:

* :mod:`paytally.plans.context` -- :class:`Inputs`, the lazily built typed tables
* :mod:`paytally.plans` -- one module per family of jobs
* :mod:`paytally.streaming` -- Structured Streaming forms of the ingest jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
