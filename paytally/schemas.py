"""Declared schemas of the raw sources and the enumerations they use."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

# Internal payments change log.  The newer extract batch adds payment_method;
# reading the old batch with this superset schema fills it with null instead of
# silently dropping the column.
TXN_LOG = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("transaction_id", S),
        T.StructField("merchant_id", S),
        T.StructField("amount", D),
        T.StructField("currency", S),
        T.StructField("status", S),
        T.StructField("description", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("Op", S),
        T.StructField("_timestamp", S),
        T.StructField("payment_method", S),
    ]
)

# Processor settlement file lines: every field as text, plus the file name.
SETTLEMENT_FIELDS = [
    "transaction_id",
    "merchant_id",
    "amount",
    "currency",
    "settled_at",
    "processor_reference",
    "status",
]
SETTLEMENT_LINES = T.StructType(
    [T.StructField("file_name", S)] + [T.StructField(c, S) for c in SETTLEMENT_FIELDS]
)

RECON_RUNS = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("reference_date", S),
        T.StructField("file_name", S),
        T.StructField("status", S),
        T.StructField("total_transactions", L),
        T.StructField("started_at", S),
        T.StructField("completed_at", S),
        T.StructField("created_at", S),
        T.StructField("Op", S),
        T.StructField("_timestamp", S),
    ]
)

RECON_RESULTS = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("run_id", L),
        T.StructField("transaction_id", S),
        T.StructField("merchant_id", S),
        T.StructField("category", S),
        T.StructField("internal_amount", D),
        T.StructField("processor_amount", D),
        T.StructField("difference", D),
        T.StructField("created_at", S),
        T.StructField("Op", S),
        T.StructField("_timestamp", S),
    ]
)

# Verdicts of runs that the service has archived.
RESULTS_ARCHIVE = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("reference_date", S),
        T.StructField("transaction_id", S),
        T.StructField("merchant_id", S),
        T.StructField("category", S),
        T.StructField("internal_amount", D),
        T.StructField("processor_amount", D),
        T.StructField("difference", D),
    ]
)

MERCHANT_LOG = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("merchant_id", S),
        T.StructField("legal_name", S),
        T.StructField("trade_name", S),
        T.StructField("document", S),
        T.StructField("primary_cnae", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("Op", S),
        T.StructField("_timestamp", S),
    ]
)

RAW_SCHEMAS = {
    "txn_log_v1": TXN_LOG,
    "txn_log_v2": TXN_LOG,
    "settlement_lines": SETTLEMENT_LINES,
    "recon_runs": RECON_RUNS,
    "recon_results": RECON_RESULTS,
    "merchant_log": MERCHANT_LOG,
    "results_archive": RESULTS_ARCHIVE,
}

# Enumerations.
CURRENCIES = ["BRL", "USD", "EUR"]
INTERNAL_STATUSES = ["COMPLETED", "PENDING", "FAILED"]
PROCESSOR_STATUSES = ["SETTLED", "REVERSED"]
RUN_STATUSES = ["IN_PROGRESS", "COMPLETED", "FAILED"]
OPS = ["I", "U", "D"]
PAYMENT_METHODS = ["pix", "credit_card", "debit_card", "boleto"]

# Reconciliation categories.
MATCHED = "MATCHED"
MISMATCHED = "MISMATCHED"
UNRECONCILED_PROCESSOR = "UNRECONCILED_PROCESSOR"
UNRECONCILED_INTERNAL = "UNRECONCILED_INTERNAL"
CATEGORIES = [MATCHED, MISMATCHED, UNRECONCILED_PROCESSOR, UNRECONCILED_INTERNAL]

# Matching rules: amounts within one cent match; a run looks back seven days,
# so its window holds eight calendar dates.
TOLERANCE = "0.01"
WINDOW_DAYS = 7

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Typed ledger row: the contract every mart reads.
LEDGER_COLUMNS = [
    "reference_date",
    "run_id",
    "transaction_id",
    "processor_reference",
    "merchant_id",
    "currency",
    "category",
    "internal_amount",
    "processor_amount",
    "difference",
    "signed_difference",
    "internal_status",
    "processor_status",
    "created_at",
    "settled_at",
    "file_name",
    "is_open",
]

# Row of one literal daily run.
RUN_RESULT_COLUMNS = [
    "reference_date",
    "run_id",
    "transaction_id",
    "processor_reference",
    "merchant_id",
    "currency",
    "category",
    "internal_amount",
    "processor_amount",
    "difference",
]
