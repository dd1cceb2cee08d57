SELECT
    journal_id, currency, business_date, batch_id,
    sum(if(direction = 'DEBIT', amount, 0)) AS debits,
    sum(if(direction = 'CREDIT', amount, 0)) AS credits,
    debits - credits AS imbalance,
    string_agg(DISTINCT source_file, ',' ORDER BY source_file) AS source_files
FROM silver_ledger_entries
GROUP BY ALL
