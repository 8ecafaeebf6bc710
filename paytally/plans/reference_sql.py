"""DuckDB SQL stating what some jobs return, over the raw tables as views.

These statements are independent restatements of the jobs' rules, used by
the tests to check the Spark plans on small tables.  The two base statements
live in ``sql/``; composite statements below embed them as common table
expressions.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).resolve().parent / "sql"

PAYMENTS_SQL = (_SQL / "internal_payments_ingest.sql").read_text()
LINES_SQL = (_SQL / "settlement_file_ingest.sql").read_text()


def _strip(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


_BASE = f"""payments AS (
{_strip(PAYMENTS_SQL)}
), lines AS (
{_strip(LINES_SQL)}
)"""

# The all-dates ledger.
LEDGER_SQL = f"""
WITH {_BASE},
j AS (
    SELECT l.reference_date AS l_date, l.file_name, l.transaction_id AS p_tid, l.processor_reference,
           l.merchant_id AS p_merchant, l.currency AS p_currency, l.amount AS processor_amount,
           l.status AS processor_status, l.settled_at,
           p.transaction_id AS i_tid, p.merchant_id AS i_merchant, p.currency AS i_currency,
           p.amount AS internal_amount, p.status AS internal_status, p.created_at,
           CAST(p.created_at AS DATE) AS created_date
    FROM lines l FULL OUTER JOIN payments p
      ON l.transaction_id = p.transaction_id
     AND date_diff('day', CAST(p.created_at AS DATE), l.reference_date) BETWEEN 0 AND 7
), c AS (
    SELECT *,
           coalesce(l_date, created_date) AS reference_date,
           CASE WHEN p_tid IS NOT NULL AND i_tid IS NOT NULL
                THEN CAST(processor_amount - internal_amount AS DECIMAL(18,2)) END AS signed_difference,
           CASE WHEN p_tid IS NOT NULL AND i_tid IS NOT NULL
                     AND abs(processor_amount - internal_amount) <= 0.01 THEN 'MATCHED'
                WHEN p_tid IS NOT NULL AND i_tid IS NOT NULL THEN 'MISMATCHED'
                WHEN p_tid IS NOT NULL THEN 'UNRECONCILED_PROCESSOR'
                ELSE 'UNRECONCILED_INTERNAL' END AS category
    FROM j
)
SELECT reference_date,
       CAST(year(reference_date) * 10000 + month(reference_date) * 100 + day(reference_date) AS BIGINT) AS run_id,
       coalesce(p_tid, i_tid) AS transaction_id, processor_reference,
       coalesce(i_merchant, p_merchant) AS merchant_id, coalesce(i_currency, p_currency) AS currency,
       category, internal_amount, processor_amount,
       CAST(abs(signed_difference) AS DECIMAL(18,2)) AS difference, signed_difference,
       internal_status, processor_status, created_at, settled_at, file_name,
       CASE WHEN category = 'UNRECONCILED_INTERNAL'
            THEN created_date + 7 > (SELECT max(reference_date) FROM lines) ELSE false END AS is_open
FROM c
"""

# Operations' daily health over the ledger.
OPS_DAILY_HEALTH_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT reference_date,
       count(*) AS total,
       count(*) FILTER (WHERE category = 'MATCHED') AS matched,
       count(*) FILTER (WHERE category = 'MISMATCHED') AS mismatched,
       count(*) FILTER (WHERE category = 'UNRECONCILED_PROCESSOR') AS unreconciled_processor,
       count(*) FILTER (WHERE category = 'UNRECONCILED_INTERNAL') AS unreconciled_internal,
       count(*) FILTER (WHERE category = 'UNRECONCILED_INTERNAL' AND is_open) AS open_internal,
       round(count(*) FILTER (WHERE category = 'MATCHED') / count(*), 6) AS match_rate,
       round((count(*) - count(*) FILTER (WHERE category = 'MATCHED')) / count(*), 6) AS discrepancy_rate
FROM ledger
GROUP BY reference_date
"""

# The literal daily run of 2026-03-15.
DAILY_RUN_SQL = f"""
WITH {_BASE},
l AS (SELECT * FROM lines WHERE reference_date = DATE '2026-03-15'),
p AS (SELECT * FROM payments
      WHERE created_at >= TIMESTAMP '2026-03-08 00:00:00' AND created_at < TIMESTAMP '2026-03-16 00:00:00'),
j AS (
    SELECT l.transaction_id AS p_tid, l.processor_reference, l.merchant_id AS p_merchant, l.currency AS p_currency,
           l.amount AS processor_amount, p.transaction_id AS i_tid, p.merchant_id AS i_merchant,
           p.currency AS i_currency, p.amount AS internal_amount
    FROM l FULL OUTER JOIN p ON l.transaction_id = p.transaction_id
)
SELECT DATE '2026-03-15' AS reference_date, CAST(20260315 AS BIGINT) AS run_id,
       coalesce(p_tid, i_tid) AS transaction_id, processor_reference,
       coalesce(i_merchant, p_merchant) AS merchant_id, coalesce(i_currency, p_currency) AS currency,
       CASE WHEN p_tid IS NOT NULL AND i_tid IS NOT NULL AND abs(processor_amount - internal_amount) <= 0.01 THEN 'MATCHED'
            WHEN p_tid IS NOT NULL AND i_tid IS NOT NULL THEN 'MISMATCHED'
            WHEN p_tid IS NOT NULL THEN 'UNRECONCILED_PROCESSOR'
            ELSE 'UNRECONCILED_INTERNAL' END AS category,
       internal_amount, processor_amount,
       CASE WHEN p_tid IS NOT NULL AND i_tid IS NOT NULL
            THEN CAST(abs(processor_amount - internal_amount) AS DECIMAL(18,2)) END AS difference
FROM j
"""

# Finance's daily volume per currency.
CFO_DAILY_VOLUME_SQL = f"""
WITH {_BASE},
i AS (
    SELECT CAST(created_at AS DATE) AS day, currency, count(*) AS transacted_count,
           CAST(sum(amount) AS DECIMAL(28,2)) AS transacted_amount
    FROM payments WHERE status = 'COMPLETED' GROUP BY ALL
), pr AS (
    SELECT reference_date AS day, currency,
           count(*) FILTER (WHERE status = 'SETTLED') AS settled_count,
           CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0) AS DECIMAL(28,2)) AS settled_amount,
           count(*) FILTER (WHERE status = 'REVERSED') AS reversed_count,
           CAST(coalesce(sum(amount) FILTER (WHERE status = 'REVERSED'), 0) AS DECIMAL(28,2)) AS reversed_amount
    FROM lines GROUP BY ALL
)
SELECT coalesce(i.day, pr.day) AS day, coalesce(i.currency, pr.currency) AS currency,
       CAST(coalesce(transacted_count, 0) AS BIGINT) AS transacted_count,
       CAST(coalesce(transacted_amount, 0) AS DECIMAL(28,2)) AS transacted_amount,
       CAST(coalesce(settled_count, 0) AS BIGINT) AS settled_count,
       CAST(coalesce(settled_amount, 0) AS DECIMAL(28,2)) AS settled_amount,
       CAST(coalesce(reversed_count, 0) AS BIGINT) AS reversed_count,
       CAST(coalesce(reversed_amount, 0) AS DECIMAL(28,2)) AS reversed_amount,
       CAST(coalesce(settled_amount, 0) - coalesce(reversed_amount, 0) AS DECIMAL(28,2)) AS net_amount
FROM i FULL OUTER JOIN pr ON i.day = pr.day AND i.currency = pr.currency
"""

# Payments settled after their window closed.
LATE_SETTLEMENTS_SQL = f"""
WITH {_BASE}
SELECT l.transaction_id, l.processor_reference, l.reference_date, CAST(p.created_at AS DATE) AS created_date,
       CAST(date_diff('day', CAST(p.created_at AS DATE), l.reference_date) AS INTEGER) AS days_after_creation,
       CAST(date_diff('day', CAST(p.created_at AS DATE), l.reference_date) - 7 AS INTEGER) AS days_late,
       p.amount AS internal_amount, l.amount AS processor_amount, l.status AS processor_status
FROM lines l JOIN payments p ON l.transaction_id = p.transaction_id
WHERE date_diff('day', CAST(p.created_at AS DATE), l.reference_date) > 7
"""

# Reversals of payments with no internal record.
ORPHAN_REVERSALS_SQL = f"""
WITH {_BASE}
SELECT reference_date, transaction_id, processor_reference, merchant_id, amount, currency, settled_at,
       coalesce(starts_with(processor_reference, 'PS-ORPHAN-'), false) AS is_planted_orphan, line_count
FROM lines l
WHERE status = 'REVERSED'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_id = l.transaction_id)
"""

# Raw rows per source table.
TABLE_ROW_COUNTS_SQL = """
SELECT 'txn_log_v1' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS files, CAST(NULL AS BIGINT) AS dated_files FROM txn_log_v1
UNION ALL SELECT 'txn_log_v2', count(*), NULL, NULL FROM txn_log_v2
UNION ALL SELECT 'settlement_lines', count(*), count(DISTINCT file_name),
       count(DISTINCT file_name) FILTER (WHERE regexp_full_match(file_name, 'settlement_\\d{4}-\\d{2}-\\d{2}\\.csv'))
FROM settlement_lines
UNION ALL SELECT 'recon_runs', count(*), NULL, NULL FROM recon_runs
UNION ALL SELECT 'recon_results', count(*), NULL, NULL FROM recon_results
UNION ALL SELECT 'merchant_log', count(*), NULL, NULL FROM merchant_log
"""

# Order-independent checksum of the ledger per date.
DATASET_FINGERPRINT_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT reference_date, count(*) AS rows,
       CAST(sum(CAST(('0x' || substr(md5(concat_ws('|',
            coalesce(transaction_id, ''), coalesce(processor_reference, ''), coalesce(category, ''),
            coalesce(CAST(internal_amount AS VARCHAR), ''), coalesce(CAST(processor_amount AS VARCHAR), ''))), 1, 15)) AS BIGINT)) AS DECIMAL(38,0)) AS fingerprint
FROM ledger GROUP BY reference_date
"""


# Current state of each run, with each date's final run.
RUNS_CURRENT_SQL = """
WITH typed AS (
    SELECT id AS run_id, TRY_CAST(trim(reference_date) AS DATE) AS reference_date, file_name, status,
           total_transactions,
           CAST(try_strptime(started_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS started_at,
           CAST(try_strptime(completed_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS completed_at,
           Op, CAST(try_strptime(_timestamp, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM recon_runs
), cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts DESC,
               CASE Op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END DESC, completed_at DESC NULLS LAST) AS rn
        FROM typed
    ) WHERE rn = 1 AND Op <> 'D'
)
SELECT run_id, reference_date, file_name, status, total_transactions, started_at, completed_at,
       CAST(floor(date_diff('second', started_at, completed_at) / 60) AS BIGINT) AS duration_minutes,
       row_number() OVER (PARTITION BY reference_date ORDER BY
           CASE WHEN status = 'COMPLETED' THEN 1 ELSE 0 END DESC,
           CASE WHEN status = 'COMPLETED' THEN completed_at END DESC NULLS LAST,
           CASE WHEN status <> 'COMPLETED' THEN started_at END DESC NULLS LAST,
           run_id DESC) = 1 AS is_final
FROM cur
"""

# Standing recorded verdicts: results of each date's final run.
RECORDED_CURRENT_SQL = f"""
WITH runs AS ({RUNS_CURRENT_SQL})
SELECT r.id AS result_id, r.run_id, runs.reference_date, r.transaction_id, r.merchant_id, r.category,
       CASE WHEN isfinite(r.internal_amount) THEN TRY_CAST(CAST(r.internal_amount AS VARCHAR) AS DECIMAL(18,2)) END AS internal_amount,
       CASE WHEN isfinite(r.processor_amount) THEN TRY_CAST(CAST(r.processor_amount AS VARCHAR) AS DECIMAL(18,2)) END AS processor_amount,
       CASE WHEN isfinite(r.difference) THEN TRY_CAST(CAST(r.difference AS VARCHAR) AS DECIMAL(18,2)) END AS difference,
       CAST(try_strptime(r.created_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS created_at
FROM recon_results r JOIN runs ON r.run_id = runs.run_id AND runs.is_final
"""

# Category count and share, recorded and recomputed.
CATEGORY_DISTRIBUTION_SQL = f"""
WITH ledger AS ({LEDGER_SQL}), rec AS ({RECORDED_CURRENT_SQL}),
src AS (SELECT 'RECORDED' AS source, category FROM rec UNION ALL SELECT 'LEDGER', category FROM ledger),
grid AS (SELECT * FROM (VALUES ('RECORDED'), ('LEDGER')) s(source),
         (VALUES ('MATCHED'), ('MISMATCHED'), ('UNRECONCILED_PROCESSOR'), ('UNRECONCILED_INTERNAL')) c(category)),
counts AS (SELECT source, category, count(*) AS n FROM src GROUP BY ALL),
totals AS (SELECT source, count(*) AS t FROM src GROUP BY ALL)
SELECT g.source, g.category, CAST(coalesce(n, 0) AS BIGINT) AS rows,
       coalesce(round(coalesce(n, 0) / t, 6), 0.0) AS share
FROM grid g LEFT JOIN counts USING (source, category) LEFT JOIN totals USING (source)
"""

# The k = 5 largest mismatches per date and currency.
OPS_TOP_MISMATCHES_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT reference_date, currency, CAST(rank AS INTEGER) AS rank, transaction_id, processor_reference, merchant_id,
       difference, signed_difference
FROM (
    SELECT *, row_number() OVER (PARTITION BY reference_date, currency
                                 ORDER BY difference DESC, transaction_id, processor_reference) AS rank
    FROM ledger WHERE category = 'MISMATCHED'
) WHERE rank <= 5
"""

# Paired rows by exact difference per date and currency.
ROUNDING_NOISE_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT reference_date, currency,
       count(*) FILTER (WHERE difference = 0) AS exact_pairs,
       count(*) FILTER (WHERE difference = 0.01) AS one_cent_pairs,
       count(*) FILTER (WHERE difference > 0.01) AS over_cent_pairs,
       count(*) FILTER (WHERE difference = 0.01 AND signed_difference > 0) AS one_cent_up
FROM ledger WHERE difference IS NOT NULL GROUP BY ALL
"""

# Creation-to-settlement hours of paired SETTLED rows, nearest-rank percentiles.
SETTLEMENT_LAG_SQL = f"""
WITH ledger AS ({LEDGER_SQL}),
p AS (
    SELECT reference_date, date_diff('second', created_at, settled_at) / 3600.0 AS h
    FROM ledger
    WHERE internal_amount IS NOT NULL AND processor_amount IS NOT NULL AND processor_status = 'SETTLED'
), r AS (
    SELECT reference_date, h, row_number() OVER (PARTITION BY reference_date ORDER BY h) AS k,
           count(*) OVER (PARTITION BY reference_date) AS n
    FROM p
)
SELECT reference_date, CAST(max(n) AS BIGINT) AS pairs,
       min(h) FILTER (WHERE k * 100 >= n * 50) AS p50_hours,
       min(h) FILTER (WHERE k * 100 >= n * 90) AS p90_hours,
       min(h) FILTER (WHERE k * 100 >= n * 99) AS p99_hours,
       max(h) AS max_lag_hours
FROM r GROUP BY reference_date
"""

# Company-side daily volume by status.
INTERNAL_STATUS_MIX_SQL = f"""
WITH {_BASE}
SELECT CAST(created_at AS DATE) AS created_date, currency, status, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM payments GROUP BY ALL
"""

# Completed payments by method.
PAYMENT_METHOD_MIX_SQL = f"""
WITH {_BASE}
SELECT CAST(created_at AS DATE) AS created_date, currency, coalesce(payment_method, 'UNSPECIFIED') AS method,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM payments WHERE status = 'COMPLETED' GROUP BY ALL
"""

# Processor volume per merchant, day and currency.
MERCHANT_DAILY_VOLUME_SQL = f"""
WITH {_BASE}
SELECT coalesce(merchant_id, 'UNKNOWN') AS merchant_id, reference_date, currency,
       count(*) FILTER (WHERE status = 'SETTLED') AS settled_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0) AS DECIMAL(28,2)) AS settled_amount,
       count(*) FILTER (WHERE status = 'REVERSED') AS reversed_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'REVERSED'), 0) AS DECIMAL(28,2)) AS reversed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0)
            - coalesce(sum(amount) FILTER (WHERE status = 'REVERSED'), 0) AS DECIMAL(28,2)) AS net_amount
FROM lines GROUP BY ALL
"""

# Paired rows settled by the processor but FAILED or PENDING internally.
FAILED_PAYMENTS_SETTLED_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT reference_date, transaction_id, processor_reference, internal_status, category, processor_amount, currency
FROM ledger
WHERE internal_amount IS NOT NULL AND processor_amount IS NOT NULL
  AND processor_status = 'SETTLED' AND internal_status IN ('FAILED', 'PENDING')
"""

# One row per payment on either side.
PAYMENT_LIFECYCLE_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT transaction_id, max(created_at) AS created_at, max(internal_status) AS internal_status,
       max(internal_amount) AS internal_amount,
       min(settled_at) FILTER (WHERE processor_status = 'SETTLED') AS first_settled_at,
       min(settled_at) FILTER (WHERE processor_status = 'REVERSED') AS reversed_at,
       count(*) FILTER (WHERE processor_status IS NOT NULL) AS lines,
       array_to_string(list_sort(list_distinct(list(category))), ',') AS categories
FROM ledger GROUP BY transaction_id
"""

# Valid lines whose settlement date differs from the file's date.
MISDATED_LINES_SQL = f"""
WITH {_BASE}
SELECT reference_date, transaction_id, processor_reference, settled_at,
       CAST(date_diff('day', reference_date, CAST(settled_at AS DATE)) AS INTEGER) AS days_off
FROM lines WHERE CAST(settled_at AS DATE) <> reference_date
"""

# Raw lines sent more than once.
DUPLICATE_LINES_SQL = r"""
SELECT transaction_id, merchant_id, amount, currency, settled_at, processor_reference, status,
       count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS first_file, max(file_name) AS last_file
FROM settlement_lines
WHERE regexp_full_match(file_name, 'settlement_\d{4}-\d{2}-\d{2}\.csv')
GROUP BY ALL HAVING count(*) > 1
"""

# Month-end close per currency.
CFO_MONTHLY_CLOSE_SQL = f"""
WITH d AS ({CFO_DAILY_VOLUME_SQL})
SELECT CAST(date_trunc('month', day) AS DATE) AS month, currency,
       CAST(sum(transacted_amount) AS DECIMAL(28,2)) AS transacted_amount,
       CAST(sum(settled_amount) AS DECIMAL(28,2)) AS settled_amount,
       CAST(sum(reversed_amount) AS DECIMAL(28,2)) AS reversed_amount,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(sum(settled_amount) - sum(transacted_amount) AS DECIMAL(28,2)) AS gap
FROM d GROUP BY ALL
"""


# Current merchant dimension.
MERCHANTS_SQL = """
WITH typed AS (
    SELECT id, upper(trim(merchant_id)) AS merchant_id, legal_name, trade_name, document AS raw_document, primary_cnae,
           CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS created_at,
           CAST(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS updated_at,
           Op, CAST(try_strptime(_timestamp, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM merchant_log
), cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC,
               CASE Op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END DESC, updated_at DESC, trade_name DESC) AS rn
        FROM typed
    ) WHERE rn = 1 AND Op <> 'D' AND merchant_id IS NOT NULL
)
SELECT merchant_id, id, legal_name, trade_name, regexp_replace(raw_document, '[^0-9]', '', 'g') AS document,
       coalesce(length(regexp_replace(raw_document, '[^0-9]', '', 'g')) = 14, false) AS document_valid,
       primary_cnae, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY id) AS k FROM cur) WHERE k = 1
"""

# Payments whose merchant code is not in the current register.
UNKNOWN_MERCHANTS_SQL = f"""
WITH {_BASE}, m AS ({MERCHANTS_SQL})
SELECT upper(trim(p.merchant_id)) AS merchant_id, currency, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, min(created_at) AS first_created, max(created_at) AS last_created
FROM payments p
WHERE p.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.merchant_id = upper(trim(p.merchant_id)))
GROUP BY ALL
"""

# Open unreconciled items by side, currency and age.
UNRECONCILED_AGING_SQL = f"""
WITH ledger AS ({LEDGER_SQL}), a AS (SELECT max(reference_date) AS d FROM ledger),
u AS (
    SELECT CASE WHEN category = 'UNRECONCILED_PROCESSOR' THEN 'PROCESSOR' ELSE 'INTERNAL' END AS side, currency,
           date_diff('day', reference_date, (SELECT d FROM a)) AS age,
           CASE WHEN category = 'UNRECONCILED_PROCESSOR' THEN processor_amount ELSE internal_amount END AS amount
    FROM ledger
    WHERE category IN ('UNRECONCILED_PROCESSOR', 'UNRECONCILED_INTERNAL') AND reference_date <= (SELECT d FROM a)
)
SELECT side, currency,
       CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 15 THEN '8-15' ELSE '16+' END AS bucket,
       count(*) AS items, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM u GROUP BY ALL
"""

# Trailing seven-day discrepancy rate against the seven days before.
DISCREPANCY_TREND_SQL = f"""
WITH h AS ({OPS_DAILY_HEALTH_SQL}),
t AS (
    SELECT a.reference_date,
           (SELECT sum(total - matched) FROM h b WHERE b.reference_date BETWEEN a.reference_date - 6 AND a.reference_date) AS bad7,
           (SELECT sum(total) FROM h b WHERE b.reference_date BETWEEN a.reference_date - 6 AND a.reference_date) AS tot7,
           (SELECT sum(total - matched) FROM h b WHERE b.reference_date BETWEEN a.reference_date - 13 AND a.reference_date - 7) AS badp,
           (SELECT sum(total) FROM h b WHERE b.reference_date BETWEEN a.reference_date - 13 AND a.reference_date - 7) AS totp
    FROM h a
)
SELECT reference_date, round(bad7 / tot7, 6) AS rate_7d, round(badp / totp, 6) AS prev_rate_7d,
       round(round(bad7 / tot7, 6) - round(badp / totp, 6), 6) AS change,
       round(round(bad7 / tot7, 6) - round(badp / totp, 6), 6) > 0 AS rising
FROM t
"""

# Per merchant and month: ledger volume, discrepancies and rank.
MERCHANT_SCORECARD_SQL = f"""
WITH ledger AS ({LEDGER_SQL}), m AS ({MERCHANTS_SQL}),
g AS (
    SELECT coalesce(merchant_id, 'UNKNOWN') AS merchant_id, CAST(date_trunc('month', reference_date) AS DATE) AS month,
           count(*) AS rows, count(*) FILTER (WHERE category = 'MATCHED') AS matched,
           count(*) FILTER (WHERE category = 'MISMATCHED') AS mismatched,
           count(*) FILTER (WHERE category IN ('UNRECONCILED_PROCESSOR', 'UNRECONCILED_INTERNAL')) AS unreconciled
    FROM ledger GROUP BY ALL
)
SELECT g.merchant_id, month, m.trade_name, rows, mismatched, unreconciled,
       round((rows - matched) / rows, 6) AS discrepancy_rate,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY round((rows - matched) / rows, 6) DESC, rows DESC) AS INTEGER) AS rank_in_month
FROM g LEFT JOIN m ON g.merchant_id = m.merchant_id
"""

# Settled volume rolled up by currency, month, industry and merchant.
CFO_ROLLUP_SQL = f"""
WITH {_BASE}, m AS ({MERCHANTS_SQL}),
r AS (
    SELECT l.currency, CAST(date_trunc('month', l.reference_date) AS DATE) AS month,
           coalesce(m.primary_cnae, 'UNKNOWN') AS cnae, coalesce(l.merchant_id, 'UNKNOWN') AS merchant_id, l.amount
    FROM lines l LEFT JOIN m ON coalesce(l.merchant_id, 'UNKNOWN') = m.merchant_id
    WHERE l.status = 'SETTLED'
)
SELECT currency, month, cnae, merchant_id,
       CAST(grouping(month) + grouping(cnae) + grouping(merchant_id) AS INTEGER) AS level,
       count(*) AS settled_count, CAST(sum(amount) AS DECIMAL(28,2)) AS settled_amount
FROM r
GROUP BY GROUPING SETS ((currency, month, cnae, merchant_id), (currency, month, cnae), (currency, month), (currency))
"""

# Per business date: final run, file lines and standing results.
RUN_FILE_TOTALS_SQL = f"""
WITH runs AS ({RUNS_CURRENT_SQL}), rec AS ({RECORDED_CURRENT_SQL}),
f AS (
    SELECT TRY_CAST(regexp_extract(file_name, '^settlement_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS DATE) AS reference_date,
           count(*) AS file_lines
    FROM settlement_lines WHERE regexp_full_match(file_name, 'settlement_\\d{{4}}-\\d{{2}}-\\d{{2}}\\.csv') GROUP BY 1
), r AS (SELECT reference_date, count(*) AS results FROM rec GROUP BY 1),
d AS (SELECT reference_date FROM f UNION SELECT reference_date FROM r)
SELECT d.reference_date, runs.run_id, runs.file_name, CAST(coalesce(file_lines, 0) AS BIGINT) AS file_lines,
       CAST(coalesce(results, 0) AS BIGINT) AS results
FROM d LEFT JOIN f USING (reference_date) LEFT JOIN r USING (reference_date)
LEFT JOIN runs ON runs.reference_date = d.reference_date AND runs.is_final
"""

# Paired rows whose sides disagree on merchant or currency.
SIDE_CONFLICTS_SQL = f"""
WITH {_BASE}
SELECT l.reference_date, l.transaction_id, l.processor_reference, p.merchant_id AS internal_merchant_id,
       l.merchant_id AS processor_merchant_id, p.currency AS internal_currency, l.currency AS processor_currency,
       upper(trim(p.merchant_id)) IS DISTINCT FROM upper(trim(l.merchant_id)) AS merchant_conflict,
       p.currency IS DISTINCT FROM l.currency AS currency_conflict
FROM lines l JOIN payments p ON l.transaction_id = p.transaction_id
 AND date_diff('day', CAST(p.created_at AS DATE), l.reference_date) BETWEEN 0 AND 7
WHERE upper(trim(p.merchant_id)) IS DISTINCT FROM upper(trim(l.merchant_id)) OR p.currency IS DISTINCT FROM l.currency
"""

# Missing internal merchants recovered from file lines.
NULL_MERCHANT_RECOVERY_SQL = f"""
WITH {_BASE}
SELECT p.transaction_id, coalesce(min(l.merchant_id), 'UNKNOWN') AS recovered_merchant_id,
       CASE WHEN min(l.merchant_id) IS NOT NULL THEN 'PROCESSOR' ELSE 'NONE' END AS source
FROM payments p LEFT JOIN lines l ON l.transaction_id = p.transaction_id AND l.merchant_id IS NOT NULL
WHERE p.merchant_id IS NULL
GROUP BY p.transaction_id
"""

# Payments whose insert was replayed under a new id.
REPLAYED_INSERTS_SQL = r"""
WITH raw AS (
    SELECT id, transaction_id, amount, currency, status, created_at, updated_at, Op, _timestamp FROM txn_log_v1
    UNION ALL
    SELECT id, transaction_id, amount, currency, status, created_at, updated_at, Op, _timestamp FROM txn_log_v2
), v AS (
    SELECT id, lower(trim(transaction_id)) AS transaction_id,
           CAST(try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM raw
    WHERE Op = 'I'
      AND regexp_full_match(coalesce(lower(trim(transaction_id)), ''), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND isfinite(amount) AND amount >= 0
      AND try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND upper(trim(currency)) IN ('BRL', 'USD', 'EUR') AND status IN ('COMPLETED', 'PENDING', 'FAILED')
)
SELECT transaction_id, min(id) AS kept_id,
       list_sort(list_distinct(list(id)))[2:] AS replay_ids,
       CAST(count(DISTINCT id) - 1 AS INTEGER) AS replay_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM v GROUP BY transaction_id HAVING count(DISTINCT id) >= 2
"""

# Events per operation per change log.
CDC_OP_BALANCE_SQL = """
WITH t AS (
    SELECT 'txn_log' AS table_name, id, Op FROM txn_log_v1
    UNION ALL SELECT 'txn_log', id, Op FROM txn_log_v2
    UNION ALL SELECT 'recon_runs', id, Op FROM recon_runs
    UNION ALL SELECT 'recon_results', id, Op FROM recon_results
    UNION ALL SELECT 'merchant_log', id, Op FROM merchant_log
)
SELECT table_name, Op, count(*) AS rows, count(DISTINCT id) AS distinct_keys, CAST(NULL AS BOOLEAN) AS balanced
FROM t GROUP BY ALL
UNION ALL
SELECT table_name, 'ALL', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE Op = 'I') = count(*) FILTER (WHERE Op = 'U') AND count(*) FILTER (WHERE Op = 'I') > 0
FROM t GROUP BY table_name
"""

# Dirty values in the raw internal rows and file lines.
DIRTY_PROFILE_SQL = r"""
WITH l AS (SELECT * FROM settlement_lines WHERE regexp_full_match(file_name, 'settlement_\d{4}-\d{2}-\d{2}\.csv')),
t AS (SELECT id, transaction_id, merchant_id, Op FROM txn_log_v1 UNION ALL SELECT id, transaction_id, merchant_id, Op FROM txn_log_v2)
SELECT 'missing_z' AS measure, count(*) FILTER (WHERE NOT suffix(settled_at, 'Z')) AS value FROM l
UNION ALL SELECT 'comma_decimal', count(*) FILTER (WHERE contains(amount, ',')) FROM l
UNION ALL SELECT 'lowercase_merchant', count(*) FILTER (WHERE merchant_id <> upper(merchant_id)) FROM l
UNION ALL SELECT 'padded_merchant', count(*) FILTER (WHERE merchant_id <> trim(merchant_id)) FROM l
UNION ALL SELECT 'null_file_transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM l
UNION ALL SELECT 'null_internal_merchant', count(*) FILTER (WHERE merchant_id IS NULL) FROM t
UNION ALL SELECT 'replayed_keys', count(*) FROM (
    SELECT transaction_id FROM t WHERE Op = 'I' GROUP BY transaction_id HAVING count(DISTINCT id) > 1)
UNION ALL SELECT 'duplicate_lines', coalesce(sum(n - 1), 0) FROM (
    SELECT count(*) AS n FROM l GROUP BY file_name, transaction_id, merchant_id, amount, currency, settled_at, processor_reference, status)
"""


# Reversal shares per business date and currency.
REVERSAL_RATE_SQL = f"""
WITH {_BASE}
SELECT reference_date, currency, count(*) AS lines,
       count(*) FILTER (WHERE status = 'REVERSED') AS reversals,
       count(*) FILTER (WHERE status = 'REVERSED' AND NOT EXISTS (
           SELECT 1 FROM payments p WHERE p.transaction_id = l.transaction_id)) AS orphan_reversals,
       round(count(*) FILTER (WHERE status = 'REVERSED') / count(*), 6) AS reversal_rate,
       round(count(*) FILTER (WHERE status = 'REVERSED' AND NOT EXISTS (
           SELECT 1 FROM payments p WHERE p.transaction_id = l.transaction_id)) / count(*), 6) AS orphan_rate
FROM lines l GROUP BY ALL
"""

# Nearest-rank settlement lag per merchant and month.
MERCHANT_LATENCY_SQL = f"""
WITH ledger AS ({LEDGER_SQL}),
p AS (
    SELECT coalesce(merchant_id, 'UNKNOWN') AS merchant_id, CAST(date_trunc('month', reference_date) AS DATE) AS month,
           date_diff('second', created_at, settled_at) / 3600.0 AS h
    FROM ledger
    WHERE internal_amount IS NOT NULL AND processor_amount IS NOT NULL AND processor_status = 'SETTLED'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, month ORDER BY h) AS k,
           count(*) OVER (PARTITION BY merchant_id, month) AS n
    FROM p
)
SELECT merchant_id, month, CAST(max(n) AS BIGINT) AS pairs,
       min(h) FILTER (WHERE k * 100 >= n * 50) AS p50_hours,
       min(h) FILTER (WHERE k * 100 >= n * 90) AS p90_hours,
       max(h) AS max_lag_hours
FROM r GROUP BY ALL
"""

# Trailing seven-day processor net against internal completed volume.
CURRENCY_GAP_SQL = f"""
WITH d AS ({CFO_DAILY_VOLUME_SQL}),
t AS (
    SELECT day, currency,
           CAST(sum(transacted_amount) OVER w AS DECIMAL(28,2)) AS transacted_7d,
           CAST(sum(net_amount) OVER w AS DECIMAL(28,2)) AS net_7d
    FROM d
    WINDOW w AS (PARTITION BY currency ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT day, currency, transacted_7d, net_7d, CAST(net_7d - transacted_7d AS DECIMAL(28,2)) AS gap_7d,
       CASE WHEN transacted_7d <> 0 THEN round(CAST(net_7d - transacted_7d AS DOUBLE) / CAST(transacted_7d AS DOUBLE), 6) END AS gap_ratio
FROM t
"""


# Type-2 history of the merchant register.
MERCHANT_HISTORY_SQL = """
WITH d AS (
    SELECT DISTINCT id, upper(trim(merchant_id)) AS merchant_id, legal_name, trade_name, document, primary_cnae, Op,
           CAST(try_strptime(_timestamp, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM merchant_log
), v AS (
    SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, CASE Op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END) AS valid_to
    FROM d WHERE ts IS NOT NULL
)
SELECT id, ts AS valid_from, valid_to, valid_to IS NULL AS is_current, merchant_id, legal_name, trade_name, document, primary_cnae
FROM v WHERE Op IN ('I', 'U') AND (valid_to IS NULL OR valid_to > ts)
"""

# Type-2 history of each run's status.
RUN_HISTORY_SQL = """
WITH d AS (
    SELECT DISTINCT id AS run_id, TRY_CAST(trim(reference_date) AS DATE) AS reference_date, status,
           CAST(try_strptime(completed_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS completed_at, Op,
           CAST(try_strptime(_timestamp, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts,
           file_name, total_transactions, started_at, created_at
    FROM recon_runs
), v AS (
    SELECT *, lead(ts) OVER (PARTITION BY run_id ORDER BY ts, CASE Op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END) AS valid_to
    FROM d WHERE ts IS NOT NULL
)
SELECT run_id, ts AS valid_from, valid_to, valid_to IS NULL AS is_current, status, reference_date, completed_at
FROM v WHERE Op IN ('I', 'U') AND (valid_to IS NULL OR valid_to > ts)
"""


# Type-2 history of each payment's status and amount.
PAYMENT_STATUS_HISTORY_SQL = r"""
WITH raw AS (
    SELECT id, transaction_id, merchant_id, amount, currency, status, created_at, updated_at, Op, _timestamp FROM txn_log_v1
    UNION ALL
    SELECT id, transaction_id, merchant_id, amount, currency, status, created_at, updated_at, Op, _timestamp FROM txn_log_v2
), v AS (
    SELECT DISTINCT id, lower(trim(transaction_id)) AS transaction_id, upper(trim(merchant_id)) AS merchant_id,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, status, Op,
           CAST(try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM raw
    WHERE regexp_full_match(coalesce(lower(trim(transaction_id)), ''), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND isfinite(amount) AND amount >= 0
      AND try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND upper(trim(currency)) IN ('BRL', 'USD', 'EUR') AND status IN ('COMPLETED', 'PENDING', 'FAILED')
      AND Op IN ('I', 'U', 'D')
), k AS (SELECT transaction_id, min(id) AS kept FROM v WHERE Op = 'I' GROUP BY 1),
f AS (SELECT v.* FROM v LEFT JOIN k USING (transaction_id) WHERE v.Op <> 'I' OR v.id = k.kept),
h AS (
    SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, CASE Op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END) AS valid_to
    FROM f
)
SELECT transaction_id, id, ts AS valid_from, valid_to, valid_to IS NULL AS is_current, status, amount, merchant_id
FROM h WHERE Op IN ('I', 'U') AND (valid_to IS NULL OR valid_to > ts)
"""


# Typed settlement lines with their repair flags and reasons, dated files only.
_TYPED_LINES = r"""
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(file_name, '^settlement_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS reference_date
    FROM settlement_lines
    WHERE regexp_full_match(file_name, 'settlement_\d{4}-\d{2}-\d{2}\.csv')
), t AS (
    SELECT *, lower(trim(transaction_id)) AS tid, trim(amount) AS a, trim(settled_at) AS s
    FROM dated WHERE reference_date IS NOT NULL
), r AS (
    SELECT *, CASE WHEN regexp_full_match(a, '-?\d+,\d{1,2}') THEN replace(a, ',', '.') ELSE a END AS amt_text
    FROM t
)
SELECT *,
       list_filter([
           CASE WHEN tid IS NULL THEN 'NULL_TRANSACTION_ID' END,
           CASE WHEN tid IS NOT NULL AND NOT regexp_full_match(tid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'BAD_TRANSACTION_ID' END,
           CASE WHEN NOT coalesce(regexp_full_match(amt_text, '-?\d+(\.\d{1,2})?') AND TRY_CAST(amt_text AS DECIMAL(18,2)) IS NOT NULL, false) THEN 'BAD_AMOUNT' END,
           CASE WHEN NOT coalesce(regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?') AND try_strptime(rtrim(s, 'Z'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) THEN 'BAD_SETTLED_AT' END,
           CASE WHEN NOT coalesce(trim(currency) IN ('BRL', 'USD', 'EUR'), false) THEN 'BAD_CURRENCY' END,
           CASE WHEN NOT coalesce(trim(status) IN ('SETTLED', 'REVERSED'), false) THEN 'BAD_STATUS' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM r
"""

# Rejected file lines with their raw text and reasons.
SETTLEMENT_QUARANTINE_SQL = f"""
WITH t AS ({_TYPED_LINES})
SELECT file_name, transaction_id, merchant_id, amount, currency, settled_at, processor_reference, status, reasons
FROM t WHERE len(reasons) > 0
"""

# Rejected internal change rows with every reason.
INTERNAL_QUARANTINE_SQL = r"""
WITH raw AS (
    SELECT 1 AS batch, id, transaction_id, amount, currency, status, created_at, updated_at, Op, _timestamp FROM txn_log_v1
    UNION ALL
    SELECT 2, id, transaction_id, amount, currency, status, created_at, updated_at, Op, _timestamp FROM txn_log_v2
), r AS (
    SELECT *, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(lower(trim(transaction_id)), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) THEN 'BAD_TRANSACTION_ID' END,
        CASE WHEN NOT coalesce(isfinite(amount) AND amount >= 0, false) THEN 'BAD_AMOUNT' END,
        CASE WHEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z') IS NULL OR try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S%z') IS NULL
                  OR try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') IS NULL THEN 'BAD_TIMESTAMP' END,
        CASE WHEN NOT coalesce(upper(trim(currency)) IN ('BRL', 'USD', 'EUR'), false) THEN 'BAD_CURRENCY' END,
        CASE WHEN NOT coalesce(status IN ('COMPLETED', 'PENDING', 'FAILED'), false) THEN 'BAD_STATUS' END,
        CASE WHEN NOT coalesce(Op IN ('I', 'U', 'D'), false) THEN 'BAD_OP' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM raw
)
SELECT batch, id, transaction_id, Op, _timestamp, reasons FROM r WHERE len(reasons) > 0
"""

# Both raw batches, every row.
TXN_BATCHES_UNION_SQL = """
SELECT 1 AS batch, id, transaction_id, merchant_id, amount, currency, status, description, created_at, updated_at, Op, _timestamp,
       CAST(NULL AS VARCHAR) AS payment_method
FROM txn_log_v1
UNION ALL
SELECT 2, id, transaction_id, merchant_id, amount, currency, status, description, created_at, updated_at, Op, _timestamp, payment_method
FROM txn_log_v2
"""

# Valid lines of the latest business date.
LATEST_DAY_SQL = f"""
WITH {_BASE}
SELECT reference_date, file_name, transaction_id, merchant_id, amount, currency, settled_at, processor_reference, status, line_count
FROM lines WHERE reference_date = (SELECT max(reference_date) FROM lines)
"""

# Per received file: lines, valid, rejected, repaired, time range and totals.
SETTLEMENT_MANIFEST_SQL = r"""
WITH t AS (
    SELECT file_name,
           TRY_CAST(regexp_extract(file_name, '^settlement_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS reference_date,
           lower(trim(transaction_id)) AS tid, trim(amount) AS a, trim(settled_at) AS s, trim(currency) AS c, trim(status) AS st,
           merchant_id AS raw_m
    FROM settlement_lines
), r AS (
    SELECT *, CASE WHEN regexp_full_match(a, '-?\d+,\d{1,2}') THEN replace(a, ',', '.') ELSE a END AS amt_text,
           coalesce(regexp_full_match(a, '-?\d+,\d{1,2}'), false) AS rep_a,
           coalesce(regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'), false) AS rep_t,
           coalesce(upper(trim(raw_m)) <> raw_m, false) AS rep_m
    FROM t
), v AS (
    SELECT *, CASE WHEN regexp_full_match(amt_text, '-?\d+(\.\d{1,2})?') THEN TRY_CAST(amt_text AS DECIMAL(18,2)) END AS amount,
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?') THEN try_strptime(rtrim(s, 'Z'), '%Y-%m-%dT%H:%M:%S') END AS settled
    FROM r
), q AS (
    SELECT *, reference_date IS NOT NULL AND NOT (
        tid IS NOT NULL AND regexp_full_match(tid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
        AND amount IS NOT NULL AND settled IS NOT NULL AND coalesce(c IN ('BRL', 'USD', 'EUR'), false)
        AND coalesce(st IN ('SETTLED', 'REVERSED'), false)) AS rejected
    FROM v
)
SELECT file_name, max(reference_date) AS reference_date, count(*) AS lines,
       count(*) FILTER (WHERE NOT rejected) AS valid, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE NOT rejected AND (rep_a OR rep_t OR rep_m)) AS repaired,
       min(settled) FILTER (WHERE NOT rejected) AS first_settled, max(settled) FILTER (WHERE NOT rejected) AS last_settled,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT rejected AND st = 'SETTLED'), 0) AS DECIMAL(28,2)) AS settled_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT rejected AND st = 'REVERSED'), 0) AS DECIMAL(28,2)) AS reversed_amount
FROM q GROUP BY file_name
"""

# Recorded processor-only verdicts whose payment exists internally.
MISFILED_RESULTS_SQL = f"""
WITH {_BASE}, rec AS ({RECORDED_CURRENT_SQL})
SELECT rec.result_id, rec.reference_date, rec.transaction_id, rec.processor_amount,
       p.created_at AS internal_created_at, p.amount AS internal_amount
FROM rec JOIN payments p ON lower(trim(rec.transaction_id)) = p.transaction_id
WHERE rec.category = 'UNRECONCILED_PROCESSOR'
"""

# PENDING payments by currency and age.
PENDING_AGING_SQL = r"""
WITH p AS (""" + PAYMENTS_SQL.replace(";", "") + r"""),
raw AS (SELECT _timestamp FROM txn_log_v1 UNION ALL SELECT _timestamp FROM txn_log_v2),
a AS (SELECT max(CAST(try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP)) AS t FROM raw),
h AS (SELECT currency, amount, floor(date_diff('second', created_at, (SELECT t FROM a)) / 3600) AS hours FROM p WHERE status = 'PENDING')
SELECT currency,
       CASE WHEN hours < 24 THEN '0-24h' WHEN hours < 72 THEN '24-72h' WHEN hours < 168 THEN '3-7d' ELSE '7d+' END AS bucket,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM h GROUP BY ALL
"""

# Run status per calendar date, 2026-03-01 to 2026-04-29, as of 2026-04-30T00:00Z.
OPS_RUN_HEALTH_SQL = f"""
WITH runs AS ({RUNS_CURRENT_SQL}),
cal AS (SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2026-03-01', DATE '2026-04-30', INTERVAL 1 DAY) t(d)),
per AS (
    SELECT reference_date, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
           max(run_id) FILTER (WHERE is_final) AS final_run_id
    FROM runs GROUP BY reference_date
)
SELECT cal.calendar_date, CAST(coalesce(per.runs, 0) AS BIGINT) AS runs, CAST(coalesce(per.failed_runs, 0) AS BIGINT) AS failed_runs,
       per.final_run_id, f.status AS final_status, f.duration_minutes AS final_duration_minutes,
       CASE WHEN per.runs IS NULL THEN 'MISSING'
            WHEN f.status = 'IN_PROGRESS' AND f.started_at < TIMESTAMP '2026-04-30 00:00:00' - INTERVAL 6 HOUR THEN 'STUCK'
            WHEN f.status = 'IN_PROGRESS' THEN 'RUNNING'
            WHEN f.status = 'FAILED' THEN 'FAILED'
            WHEN f.status = 'COMPLETED' AND per.failed_runs > 0 THEN 'RECOVERED'
            ELSE 'OK' END AS health
FROM cal LEFT JOIN per ON per.reference_date = cal.calendar_date
LEFT JOIN runs f ON f.run_id = per.final_run_id
"""

# Daily-run rows summed per date, currency and category.
DAILY_RUN_SUMMARY_SQL = f"""
WITH {_BASE},
d AS (SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '^settlement_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS DATE) AS run_date
      FROM settlement_lines WHERE regexp_full_match(file_name, 'settlement_\\d{{4}}-\\d{{2}}-\\d{{2}}\\.csv')),
ps AS (SELECT p.*, d.run_date FROM payments p JOIN d ON date_diff('day', CAST(p.created_at AS DATE), d.run_date) BETWEEN 0 AND 7),
ls AS (SELECT l.*, l.reference_date AS run_date FROM lines l),
j AS (
    SELECT coalesce(ls.run_date, ps.run_date) AS reference_date,
           coalesce(ps.currency, ls.currency) AS currency,
           CASE WHEN ls.transaction_id IS NOT NULL AND ps.transaction_id IS NOT NULL AND abs(ls.amount - ps.amount) <= 0.01 THEN 'MATCHED'
                WHEN ls.transaction_id IS NOT NULL AND ps.transaction_id IS NOT NULL THEN 'MISMATCHED'
                WHEN ls.transaction_id IS NOT NULL THEN 'UNRECONCILED_PROCESSOR'
                ELSE 'UNRECONCILED_INTERNAL' END AS category,
           ps.amount AS internal_amount, ls.amount AS processor_amount,
           CASE WHEN ls.transaction_id IS NOT NULL AND ps.transaction_id IS NOT NULL THEN abs(ls.amount - ps.amount) END AS difference
    FROM ls FULL OUTER JOIN ps ON ls.transaction_id = ps.transaction_id AND ls.run_date = ps.run_date
)
SELECT reference_date, currency, category, count(*) AS rows,
       CAST(coalesce(sum(internal_amount), 0) AS DECIMAL(28,2)) AS internal_amount,
       CAST(coalesce(sum(processor_amount), 0) AS DECIMAL(28,2)) AS processor_amount,
       CAST(coalesce(sum(difference), 0) AS DECIMAL(28,2)) AS absolute_difference
FROM j GROUP BY ALL
"""


# Every literal daily run over every dated file.
BACKFILL_SQL = f"""
WITH {_BASE},
d AS (SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '^settlement_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS DATE) AS run_date
      FROM settlement_lines WHERE regexp_full_match(file_name, 'settlement_\\d{{4}}-\\d{{2}}-\\d{{2}}\\.csv')),
ps AS (SELECT p.*, d.run_date FROM payments p JOIN d ON date_diff('day', CAST(p.created_at AS DATE), d.run_date) BETWEEN 0 AND 7),
ls AS (SELECT l.*, l.reference_date AS run_date FROM lines l)
SELECT coalesce(ls.run_date, ps.run_date) AS reference_date,
       CAST(year(coalesce(ls.run_date, ps.run_date)) * 10000 + month(coalesce(ls.run_date, ps.run_date)) * 100
            + day(coalesce(ls.run_date, ps.run_date)) AS BIGINT) AS run_id,
       coalesce(ls.transaction_id, ps.transaction_id) AS transaction_id, ls.processor_reference,
       coalesce(ps.merchant_id, ls.merchant_id) AS merchant_id, coalesce(ps.currency, ls.currency) AS currency,
       CASE WHEN ls.transaction_id IS NOT NULL AND ps.transaction_id IS NOT NULL AND abs(ls.amount - ps.amount) <= 0.01 THEN 'MATCHED'
            WHEN ls.transaction_id IS NOT NULL AND ps.transaction_id IS NOT NULL THEN 'MISMATCHED'
            WHEN ls.transaction_id IS NOT NULL THEN 'UNRECONCILED_PROCESSOR'
            ELSE 'UNRECONCILED_INTERNAL' END AS category,
       ps.amount AS internal_amount, ls.amount AS processor_amount,
       CASE WHEN ls.transaction_id IS NOT NULL AND ps.transaction_id IS NOT NULL
            THEN CAST(abs(ls.amount - ps.amount) AS DECIMAL(18,2)) END AS difference
FROM ls FULL OUTER JOIN ps ON ls.transaction_id = ps.transaction_id AND ls.run_date = ps.run_date
"""

# Per-date category counts of the stored daily runs.
STREAM_DAILY_HEALTH_SQL = f"""
WITH r AS ({BACKFILL_SQL})
SELECT reference_date, count(*) AS total,
       count(*) FILTER (WHERE category = 'MATCHED') AS matched,
       count(*) FILTER (WHERE category = 'MISMATCHED') AS mismatched,
       count(*) FILTER (WHERE category = 'UNRECONCILED_PROCESSOR') AS unreconciled_processor,
       count(*) FILTER (WHERE category = 'UNRECONCILED_INTERNAL') AS unreconciled_internal,
       round((count(*) - count(*) FILTER (WHERE category = 'MATCHED')) / count(*), 6) AS discrepancy_rate
FROM r GROUP BY reference_date
"""

# The ledger as stored by the incremental refresh.
LEDGER_REFRESH_SQL = f"""
WITH ledger AS ({LEDGER_SQL})
SELECT reference_date, transaction_id, processor_reference, category, internal_amount, processor_amount, is_open FROM ledger
"""

# Each run's declared total against its file's lines and its results.
RUN_CONTROL_TOTALS_SQL = f"""
WITH {_BASE}, runs AS ({RUNS_CURRENT_SQL}),
f AS (SELECT file_name, count(*) AS file_lines FROM settlement_lines GROUP BY 1),
r AS (SELECT run_id, count(*) AS processor_results FROM recon_results
      WHERE processor_amount IS NOT NULL AND NOT isnan(processor_amount) GROUP BY 1),
o AS (SELECT file_name, count(*) AS orphan_lines FROM settlement_lines l
      WHERE upper(trim(status)) = 'REVERSED'
        AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_id = lower(trim(l.transaction_id)))
      GROUP BY 1),
t AS (
    SELECT runs.run_id, runs.reference_date, runs.status, runs.total_transactions AS declared,
           CAST(coalesce(f.file_lines, 0) AS BIGINT) AS file_lines,
           CAST(coalesce(r.processor_results, 0) AS BIGINT) AS processor_results,
           CAST(coalesce(o.orphan_lines, 0) AS BIGINT) AS orphan_lines
    FROM runs LEFT JOIN f USING (file_name) LEFT JOIN r USING (run_id) LEFT JOIN o USING (file_name)
)
SELECT *, declared - file_lines AS line_gap, declared - (processor_results + orphan_lines) AS result_gap,
       declared - file_lines = 0 AND declared - (processor_results + orphan_lines) = 0 AS ties
FROM t
"""

# Standing verdicts against the recomputed ledger, per payment.
RECORDED_AUDIT_SQL = f"""
WITH {_BASE}, ledger AS ({LEDGER_SQL}), rec AS ({RECORDED_CURRENT_SQL}),
r AS (SELECT lower(trim(transaction_id)) AS transaction_id, list_sort(list_distinct(list(category))) AS c
      FROM rec WHERE transaction_id IS NOT NULL GROUP BY 1),
m AS (SELECT transaction_id, list_sort(list_distinct(list(category))) AS c FROM ledger WHERE transaction_id IS NOT NULL GROUP BY 1),
late AS (SELECT DISTINCT l.transaction_id FROM lines l JOIN payments p ON l.transaction_id = p.transaction_id
         WHERE date_diff('day', CAST(p.created_at AS DATE), l.reference_date) > 7)
SELECT coalesce(r.transaction_id, m.transaction_id) AS transaction_id,
       array_to_string(r.c, ',') AS recorded_categories, array_to_string(m.c, ',') AS recomputed_categories,
       CASE WHEN r.c IS NULL THEN 'NOT_RECORDED'
            WHEN m.c IS NULL THEN 'NOT_RECOMPUTED'
            WHEN r.c = m.c THEN 'AGREES'
            WHEN list_contains(m.c, 'UNRECONCILED_PROCESSOR') AND list_contains(m.c, 'UNRECONCILED_INTERNAL')
                 AND coalesce(r.transaction_id, m.transaction_id) IN (SELECT transaction_id FROM late) THEN 'LATE'
            ELSE 'DIFFERS' END AS audit_status
FROM r FULL OUTER JOIN m ON r.transaction_id = m.transaction_id
"""

# Standing results joined to their final run and current merchant.
FACT_SQL = f"""
WITH runs AS ({RUNS_CURRENT_SQL}), rec AS ({RECORDED_CURRENT_SQL}), m AS ({MERCHANTS_SQL})
SELECT rec.result_id, rec.run_id, rec.reference_date, runs.file_name, runs.status AS run_status, rec.transaction_id,
       rec.merchant_id, m.trade_name, m.legal_name, m.primary_cnae, m.merchant_id IS NOT NULL AS merchant_known,
       rec.category, rec.internal_amount, rec.processor_amount, rec.difference, rec.created_at
FROM rec LEFT JOIN runs ON rec.run_id = runs.run_id LEFT JOIN m ON upper(trim(rec.merchant_id)) = m.merchant_id
"""


# Open internal payments per date and currency (brute force over the calendar).
DAILY_OPEN_ITEMS_SQL = f"""
WITH {_BASE},
cal AS (SELECT CAST(d AS DATE) AS as_of_date FROM range((SELECT min(reference_date) FROM lines),
        (SELECT max(reference_date) FROM lines) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
o AS (
    SELECT cal.as_of_date, p.currency, p.amount, CAST(p.created_at AS DATE) AS c
    FROM cal JOIN payments p ON CAST(p.created_at AS DATE) BETWEEN cal.as_of_date - 7 AND cal.as_of_date
    WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.transaction_id = p.transaction_id
                      AND l.reference_date BETWEEN CAST(p.created_at AS DATE) AND cal.as_of_date)
)
SELECT as_of_date, currency, count(*) AS open_items, CAST(sum(amount) AS DECIMAL(28,2)) AS open_amount,
       count(*) FILTER (WHERE c = as_of_date - 7) AS expiring
FROM o GROUP BY ALL
"""

# Dates whose discrepancy rate is far above the previous 28 days.
ANOMALIES_SQL = f"""
WITH h AS ({OPS_DAILY_HEALTH_SQL}),
b AS (
    SELECT a.reference_date, a.discrepancy_rate,
           (SELECT avg(discrepancy_rate) FROM h x WHERE x.reference_date BETWEEN a.reference_date - 28 AND a.reference_date - 1) AS mean,
           (SELECT stddev_pop(discrepancy_rate) FROM h x WHERE x.reference_date BETWEEN a.reference_date - 28 AND a.reference_date - 1) AS sd,
           (SELECT count(*) FROM h x WHERE x.reference_date BETWEEN a.reference_date - 28 AND a.reference_date - 1) AS n
    FROM h a
), z AS (SELECT *, CASE WHEN n >= 7 AND sd > 0 THEN (discrepancy_rate - mean) / sd END AS z FROM b)
SELECT reference_date, discrepancy_rate, round(mean, 6) AS baseline_mean, round(sd, 6) AS baseline_sd, round(z, 3) AS z
FROM z WHERE z > 3
"""

# Change-log lag per change date and operation.
CDC_EXTRACT_LAG_SQL = r"""
WITH raw AS (
    SELECT id, transaction_id, merchant_id, amount, currency, status, description, CAST(NULL AS VARCHAR) AS payment_method,
           created_at, updated_at, Op, _timestamp, 1 AS batch FROM txn_log_v1
    UNION ALL
    SELECT id, transaction_id, merchant_id, amount, currency, status, description, payment_method,
           created_at, updated_at, Op, _timestamp, 2 FROM txn_log_v2
), v AS (
    SELECT DISTINCT id, lower(trim(transaction_id)) AS transaction_id, upper(trim(merchant_id)) AS merchant_id,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, upper(trim(currency)) AS currency, status, description,
           payment_method, Op,
           CAST(try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS created,
           CAST(try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS updated,
           CAST(try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM raw
    WHERE regexp_full_match(coalesce(lower(trim(transaction_id)), ''), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND isfinite(amount) AND amount >= 0
      AND try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
      AND upper(trim(currency)) IN ('BRL', 'USD', 'EUR') AND status IN ('COMPLETED', 'PENDING', 'FAILED')
      AND Op IN ('I', 'U', 'D')
), l AS (
    SELECT CAST(ts AS DATE) AS change_date, Op,
           date_diff('second', CASE WHEN Op = 'I' THEN created ELSE updated END, ts) AS lag, updated > ts AS ahead
    FROM v
), r AS (
    SELECT *, row_number() OVER (PARTITION BY change_date, Op ORDER BY lag) AS k, count(*) OVER (PARTITION BY change_date, Op) AS n FROM l
)
SELECT change_date, Op, count(*) AS changes, max(lag) AS max_lag_seconds,
       CAST(min(lag) FILTER (WHERE k * 100 >= n * 50) AS BIGINT) AS median_lag_seconds, count(*) FILTER (WHERE ahead) AS ahead
FROM r GROUP BY ALL
"""

# The service's way of recording verdicts, rebuilt from typed payments and lines.
SYNTH_RECORDED_SQL = f"""
WITH {_BASE},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY settled_at NULLS LAST, processor_reference NULLS LAST, reference_date, amount, status) AS k
                     FROM lines WHERE transaction_id IS NOT NULL) WHERE k = 1),
j AS (SELECT f.transaction_id AS l_tid, f.reference_date AS l_date, f.amount AS processor_amount, f.status AS l_status,
             p.transaction_id AS p_tid, p.amount AS internal_amount, CAST(p.created_at AS DATE) AS c
      FROM f FULL OUTER JOIN payments p ON f.transaction_id = p.transaction_id)
SELECT coalesce(l_tid, p_tid) AS transaction_id, coalesce(l_date, c) AS anchor_date,
       CASE WHEN p_tid IS NULL THEN 'UNRECONCILED_PROCESSOR' WHEN l_tid IS NULL THEN 'UNRECONCILED_INTERNAL'
            WHEN abs(processor_amount - internal_amount) <= 0.01 THEN 'MATCHED' ELSE 'MISMATCHED' END AS category,
       internal_amount, processor_amount, CAST(abs(processor_amount - internal_amount) AS DECIMAL(18,2)) AS difference
FROM j WHERE l_status = 'SETTLED' OR l_tid IS NULL
"""

# Each ledger row with the merchant version in force at creation (or settlement).
MERCHANT_AS_OF_SQL = f"""
WITH ledger AS ({LEDGER_SQL}), h AS ({MERCHANT_HISTORY_SQL}),
c AS (
    SELECT l.*, h.id AS vid, h.valid_from AS version_valid_from, h.trade_name, h.primary_cnae,
           row_number() OVER (PARTITION BY l.merchant_id, coalesce(l.created_at, l.settled_at) ORDER BY h.id, h.valid_from DESC) AS k
    FROM (SELECT DISTINCT merchant_id, created_at, settled_at FROM ledger) l
    JOIN h ON h.merchant_id = l.merchant_id AND h.valid_from <= coalesce(l.created_at, l.settled_at)
          AND (h.valid_to IS NULL OR coalesce(l.created_at, l.settled_at) < h.valid_to)
), r AS (SELECT DISTINCT merchant_id, coalesce(created_at, settled_at) AS t, version_valid_from, trade_name, primary_cnae FROM c WHERE k = 1)
SELECT ledger.reference_date, ledger.transaction_id, ledger.processor_reference, ledger.category, ledger.merchant_id,
       r.version_valid_from, r.trade_name, r.primary_cnae, r.merchant_id IS NOT NULL AS version_found
FROM ledger LEFT JOIN r ON r.merchant_id = ledger.merchant_id AND r.t = coalesce(ledger.created_at, ledger.settled_at)
"""

# Discrepancies per industry code and month, merchant attributes as of each payment.
INDUSTRY_ROLLUP_SQL = f"""
WITH a AS ({MERCHANT_AS_OF_SQL})
SELECT coalesce(primary_cnae, 'UNKNOWN') AS cnae, CAST(date_trunc('month', reference_date) AS DATE) AS month,
       count(*) AS rows, count(*) FILTER (WHERE category = 'MATCHED') AS matched,
       round((count(*) - count(*) FILTER (WHERE category = 'MATCHED')) / count(*), 6) AS discrepancy_rate,
       count(DISTINCT merchant_id) AS merchants
FROM a GROUP BY ALL
"""

# Valid lines written back as text, one row per delivered copy.
CSV_EXPORT_SQL = f"""
WITH {_BASE}
SELECT reference_date, transaction_id, merchant_id, CAST(amount AS VARCHAR) AS amount, currency,
       strftime(settled_at, '%Y-%m-%dT%H:%M:%SZ') AS settled_at, processor_reference, status
FROM lines, range(line_count) t(i)
"""

# Each reversal with the latest earlier settlement of the same payment.
REVERSAL_PAIRS_SQL = f"""
WITH {_BASE},
r AS (SELECT * FROM lines WHERE status = 'REVERSED' AND transaction_id IS NOT NULL),
c AS (
    SELECT r.transaction_id, r.processor_reference AS reversal_reference, r.reference_date AS reversal_date, r.settled_at AS r_at,
           r.amount AS r_amount, r.file_name AS r_file, r.merchant_id AS r_m, r.currency AS r_c,
           s.processor_reference AS s_ref, s.reference_date AS s_date, s.settled_at AS s_at, s.amount AS s_amount,
           row_number() OVER (PARTITION BY r.transaction_id, r.processor_reference, r.reference_date, r.settled_at, r.amount, r.file_name, r.merchant_id, r.currency
                              ORDER BY s.settled_at DESC NULLS LAST, s.processor_reference DESC NULLS LAST, s.reference_date DESC NULLS LAST,
                                       s.amount DESC NULLS LAST) AS k
    FROM r LEFT JOIN lines s ON s.transaction_id = r.transaction_id AND s.status = 'SETTLED' AND s.settled_at <= r.settled_at
)
SELECT transaction_id, reversal_reference, reversal_date, s_ref AS settled_reference, s_date AS settled_date,
       CAST(floor(date_diff('second', s_at, r_at) / 86400) AS INTEGER) AS days_between,
       s_amount = r_amount AS amount_equal, s_ref IS NOT NULL OR s_at IS NOT NULL AS has_settlement
FROM c WHERE k = 1
"""

REFERENCE_SQL = {
    "internal_payments_ingest": PAYMENTS_SQL,
    "settlement_file_ingest": LINES_SQL,
    "reconciliation_ledger": LEDGER_SQL,
    "ops_daily_health": OPS_DAILY_HEALTH_SQL,
    "daily_reconciliation_run": DAILY_RUN_SQL,
    "cfo_daily_volume": CFO_DAILY_VOLUME_SQL,
    "late_settlements": LATE_SETTLEMENTS_SQL,
    "orphan_reversals": ORPHAN_REVERSALS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "dataset_fingerprint": DATASET_FINGERPRINT_SQL,
    "run_log_current": RUNS_CURRENT_SQL,
    "recorded_results_current": RECORDED_CURRENT_SQL,
    "category_distribution": CATEGORY_DISTRIBUTION_SQL,
    "ops_top_mismatches": OPS_TOP_MISMATCHES_SQL,
    "rounding_noise_profile": ROUNDING_NOISE_SQL,
    "settlement_lag_profile": SETTLEMENT_LAG_SQL,
    "internal_daily_status_mix": INTERNAL_STATUS_MIX_SQL,
    "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
    "merchant_daily_volume": MERCHANT_DAILY_VOLUME_SQL,
    "failed_payments_settled": FAILED_PAYMENTS_SETTLED_SQL,
    "payment_lifecycle": PAYMENT_LIFECYCLE_SQL,
    "misdated_file_lines": MISDATED_LINES_SQL,
    "duplicate_file_lines": DUPLICATE_LINES_SQL,
    "cfo_monthly_close": CFO_MONTHLY_CLOSE_SQL,
    "merchant_dimension_build": MERCHANTS_SQL,
    "unknown_merchant_payments": UNKNOWN_MERCHANTS_SQL,
    "ops_unreconciled_aging": UNRECONCILED_AGING_SQL,
    "ops_discrepancy_trend": DISCREPANCY_TREND_SQL,
    "merchant_discrepancy_scorecard": MERCHANT_SCORECARD_SQL,
    "cfo_volume_rollup": CFO_ROLLUP_SQL,
    "run_file_totals": RUN_FILE_TOTALS_SQL,
    "side_attribute_conflicts": SIDE_CONFLICTS_SQL,
    "null_merchant_recovery": NULL_MERCHANT_RECOVERY_SQL,
    "replayed_inserts": REPLAYED_INSERTS_SQL,
    "cdc_op_balance": CDC_OP_BALANCE_SQL,
    "dirty_data_profile": DIRTY_PROFILE_SQL,
    "reversal_rate_by_date": REVERSAL_RATE_SQL,
    "merchant_settlement_latency": MERCHANT_LATENCY_SQL,
    "currency_gap_trend": CURRENCY_GAP_SQL,
    "merchant_history": MERCHANT_HISTORY_SQL,
    "run_history": RUN_HISTORY_SQL,
    "payment_status_history": PAYMENT_STATUS_HISTORY_SQL,
    "settlement_quarantine": SETTLEMENT_QUARANTINE_SQL,
    "internal_quarantine": INTERNAL_QUARANTINE_SQL,
    "txn_batches_union": TXN_BATCHES_UNION_SQL,
    "latest_day_extract": LATEST_DAY_SQL,
    "settlement_file_manifest": SETTLEMENT_MANIFEST_SQL,
    "misfiled_processor_results": MISFILED_RESULTS_SQL,
    "pending_payment_aging": PENDING_AGING_SQL,
    "ops_run_health": OPS_RUN_HEALTH_SQL,
    "daily_run_summary": DAILY_RUN_SUMMARY_SQL,
    "reconciliation_backfill": BACKFILL_SQL,
    "stream_reconcile_arrivals": BACKFILL_SQL,
    "stream_daily_health": STREAM_DAILY_HEALTH_SQL,
    "ledger_incremental_refresh": LEDGER_REFRESH_SQL,
    "stream_settlement_ingest": LINES_SQL,
    "stream_cdc_upsert": PAYMENTS_SQL,
    "stream_merchant_upsert": MERCHANTS_SQL,
    "run_control_totals": RUN_CONTROL_TOTALS_SQL,
    "recorded_results_audit": RECORDED_AUDIT_SQL,
    "reconciliation_fact_publish": FACT_SQL,
    "daily_open_items": DAILY_OPEN_ITEMS_SQL,
    "discrepancy_rate_anomalies": ANOMALIES_SQL,
    "cdc_extract_lag": CDC_EXTRACT_LAG_SQL,
    "synth_recorded_results": SYNTH_RECORDED_SQL,
    "merchant_as_of_join": MERCHANT_AS_OF_SQL,
    "industry_discrepancy_rollup": INDUSTRY_ROLLUP_SQL,
    "settlement_csv_export": CSV_EXPORT_SQL,
    "reversal_pairs": REVERSAL_PAIRS_SQL,
}
