-- The Silver rows of all datasets, with their main amount.
SELECT 'payments' AS dataset, batch_id, amount FROM silver_payments
UNION ALL SELECT 'ledger_entries', batch_id, amount FROM silver_ledger_entries
UNION ALL SELECT 'clearing', batch_id, gross_amount FROM silver_clearing
UNION ALL SELECT 'settlement', batch_id, net_amount FROM silver_settlement
