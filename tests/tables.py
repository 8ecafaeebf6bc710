"""Build small source tables for tests, written as Parquet in a scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from paytally.schemas import RAW_SCHEMAS

TXN_DEFAULTS = {
    "merchant_id": "MERCH_0001",
    "currency": "BRL",
    "status": "COMPLETED",
    "description": "Payment",
    "Op": "I",
    "payment_method": None,
}
LINE_DEFAULTS = {
    "merchant_id": "MERCH_0001",
    "currency": "BRL",
    "status": "SETTLED",
}


def tid(n: int) -> str:
    """A well-formed payment key made up for the test."""
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def txn(n: int, created: str, amount: float, **kw) -> dict:
    row = dict(TXN_DEFAULTS)
    row.update(id=n, transaction_id=tid(n), amount=amount, created_at=created, updated_at=created, _timestamp=created)
    row.update(kw)
    return row


def line(n: int, file_date: str, amount: str, settled: str | None = None, **kw) -> dict:
    row = dict(LINE_DEFAULTS)
    row.update(
        file_name=f"settlement_{file_date}.csv",
        transaction_id=tid(n),
        amount=amount,
        settled_at=settled or f"{file_date}T12:00:00Z",
        processor_reference=f"PS-2025-{n:010d}",
    )
    row.update(kw)
    return row


def write_tables(spark: SparkSession, root: str, **tables: list[dict]) -> str:
    """Write each named raw table (missing ones empty) below a fresh folder."""
    base = f"{root}/src-{uuid.uuid4().hex[:8]}"
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        fields = [f.name for f in schema.fields]
        data = [tuple(r.get(f) for f in fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base
