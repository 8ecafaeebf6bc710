"""Structured Streaming forms of the ingest and reconciliation jobs.

Every stream reads landed files with a file source, processes each
micro-batch in ``foreachBatch`` with the same operators as the batch jobs,
and writes by replacing whole partitions (or per-epoch folders), so a batch
retried after a failure or a restart from the checkpoint neither loses nor
duplicates rows.
"""
