WITH records AS (
    SELECT 'BRONZE' AS layer, 'payments' AS dataset, * FROM raw_payments
    UNION ALL BY NAME SELECT 'BRONZE' AS layer, 'ledger_entries' AS dataset, * FROM raw_ledger_entries
    UNION ALL BY NAME SELECT 'BRONZE' AS layer, 'clearing' AS dataset, * FROM raw_clearing
    UNION ALL BY NAME SELECT 'BRONZE' AS layer, 'settlement' AS dataset, * FROM raw_settlement
    UNION ALL BY NAME
    SELECT 'SILVER' AS layer, * EXCLUDE (
        amount, authorized_amount, captured_amount, refunded_amount, risk_score, created_at, authorized_at,
        captured_at, business_date, schema_version, posted_at, journal_balanced, gross_amount, interchange_fee,
        scheme_fee, acquirer_margin, net_to_merchant, cleared_at, gross_debits, gross_credits, net_amount,
        transaction_count, executed_at)
    FROM (
        SELECT 'payments' AS dataset, * FROM silver_payments
        UNION ALL BY NAME SELECT 'ledger_entries' AS dataset, * FROM silver_ledger_entries
        UNION ALL BY NAME SELECT 'clearing' AS dataset, * FROM silver_clearing
        UNION ALL BY NAME SELECT 'settlement' AS dataset, * FROM silver_settlement
    )
)
SELECT
    layer, dataset, column_name,
    count(*) FILTER (regexp_full_match(content, '[0-9]+')) AS whole_hits,
    count(*) - whole_hits AS embedded_hits,
    count(DISTINCT file) AS file_count
FROM (SELECT source_file AS file, * EXCLUDE (card_token) FROM records)
UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (file, layer, dataset))))
WHERE regexp_matches(content, '\b[0-9]{13,19}\b')
GROUP BY ALL
