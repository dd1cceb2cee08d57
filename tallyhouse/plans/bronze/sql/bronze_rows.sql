-- The Bronze rows of all datasets, with their main amount and their contract columns as a list.
SELECT dataset, batch_id, source_file, ingested_at, rescued_data, as_money(main) AS amount, fields[:-4] AS fields
FROM (
    SELECT 'payments' AS dataset, amount AS main, [*COLUMNS(*)] AS fields, * FROM raw_payments
    UNION ALL BY NAME
    SELECT 'ledger_entries' AS dataset, amount AS main, [*COLUMNS(*)] AS fields, * FROM raw_ledger_entries
    UNION ALL BY NAME
    SELECT 'clearing' AS dataset, gross_amount AS main, [*COLUMNS(*)] AS fields, * FROM raw_clearing
    UNION ALL BY NAME
    SELECT 'settlement' AS dataset, net_amount AS main, [*COLUMNS(*)] AS fields, * FROM raw_settlement
)
