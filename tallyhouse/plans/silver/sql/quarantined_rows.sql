-- The quarantined rows of all datasets, with their main amount.
SELECT 'payments' AS dataset, batch_id, source_file, reason, as_money(amount) AS amount
FROM judged_payments WHERE reason IS NOT NULL
UNION ALL SELECT 'ledger_entries', batch_id, source_file, reason, as_money(amount) FROM quarantine_ledger_entries
UNION ALL SELECT 'clearing', batch_id, source_file, reason, as_money(gross_amount) FROM quarantine_clearing
UNION ALL SELECT 'settlement', batch_id, source_file, reason, as_money(net_amount) FROM quarantine_settlement
