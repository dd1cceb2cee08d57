SELECT
    journal_id, currency,
    sum(if(direction = 'DEBIT', amount, 0)) AS debits,
    sum(if(direction = 'CREDIT', amount, 0)) AS credits,
    debits - credits AS imbalance,
    count(*) AS entry_count
FROM silver_ledger_entries
WHERE NOT journal_balanced
GROUP BY ALL
