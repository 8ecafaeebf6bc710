-- Current typed state per internal payment: valid rows of both batches,
-- latest change per id (ties I < U < D), deleted ids dropped, then the
-- lowest id per transaction_id with the number of other ids.
WITH raw AS (
    SELECT id, transaction_id, merchant_id, amount, currency, status, description,
           CAST(NULL AS VARCHAR) AS payment_method, created_at, updated_at, Op, _timestamp
    FROM txn_log_v1
    UNION ALL
    SELECT id, transaction_id, merchant_id, amount, currency, status, description,
           payment_method, created_at, updated_at, Op, _timestamp
    FROM txn_log_v2
), typed AS (
    SELECT id,
           lower(trim(transaction_id)) AS transaction_id,
           upper(trim(merchant_id)) AS merchant_id,
           CASE WHEN isfinite(amount) THEN TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) END AS amount,
           upper(trim(currency)) AS currency,
           status, description, payment_method,
           CAST(try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS created_at,
           CAST(try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS updated_at,
           Op,
           CAST(try_strptime(trim(_timestamp), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ts
    FROM raw
), valid AS (
    SELECT * FROM typed
    WHERE regexp_full_match(coalesce(transaction_id, ''), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND amount >= 0
      AND created_at IS NOT NULL AND updated_at IS NOT NULL AND ts IS NOT NULL
      AND currency IN ('BRL', 'USD', 'EUR')
      AND status IN ('COMPLETED', 'PENDING', 'FAILED')
      AND Op IN ('I', 'U', 'D')
), current_by_id AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY ts DESC, CASE Op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END DESC,
                     updated_at DESC, status DESC, amount DESC
        ) AS rn
        FROM valid
    ) WHERE rn = 1 AND Op <> 'D'
)
SELECT transaction_id, id, merchant_id, amount, currency, status, description, payment_method,
       created_at, updated_at, CAST(replay_count AS INTEGER) AS replay_count
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id ORDER BY id) AS k,
           count(*) OVER (PARTITION BY transaction_id) - 1 AS replay_count
    FROM current_by_id
) WHERE k = 1
