-- Distinct valid lines of dated files, repaired and typed, with the number
-- of identical copies in the file.
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(file_name, '^settlement_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS reference_date
    FROM settlement_lines
    WHERE regexp_full_match(file_name, 'settlement_\d{4}-\d{2}-\d{2}\.csv')
), t AS (
    SELECT reference_date, file_name,
           trim(transaction_id) AS tid, trim(merchant_id) AS m, merchant_id AS raw_m, trim(amount) AS a,
           trim(currency) AS currency, trim(settled_at) AS s, trim(processor_reference) AS processor_reference,
           trim(status) AS status
    FROM dated
    WHERE reference_date IS NOT NULL
), r AS (
    SELECT reference_date, file_name,
           lower(tid) AS transaction_id,
           upper(m) AS merchant_id,
           CASE WHEN regexp_full_match(a, '-?\d+,\d{1,2}') THEN replace(a, ',', '.') ELSE a END AS amount_text,
           coalesce(regexp_full_match(a, '-?\d+,\d{1,2}'), false) AS amount_repaired,
           currency,
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?')
                THEN try_strptime(rtrim(s, 'Z'), '%Y-%m-%dT%H:%M:%S') END AS settled_at,
           coalesce(regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') , false) AS tz_repaired,
           coalesce(upper(m) <> raw_m, false) AS merchant_repaired,
           processor_reference, status
    FROM t
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d{1,2})?') THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount
    FROM r
)
SELECT reference_date, file_name, transaction_id, merchant_id, amount, currency, settled_at,
       processor_reference, status, amount_repaired, tz_repaired, merchant_repaired,
       CAST(count(*) AS INTEGER) AS line_count
FROM typed
WHERE transaction_id IS NOT NULL
  AND regexp_full_match(transaction_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  AND amount IS NOT NULL AND settled_at IS NOT NULL
  AND currency IN ('BRL', 'USD', 'EUR') AND status IN ('SETTLED', 'REVERSED')
GROUP BY ALL
