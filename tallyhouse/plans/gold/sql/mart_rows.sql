-- The rows of all marts, each with the amount that its mart's control total adds up.
SELECT 'merchant_revenue' AS mart, batch_id, gross_amount AS amount, source_files FROM gold_merchant_revenue
UNION ALL SELECT 'settlement_positions', batch_id, net_amount, source_files FROM gold_settlement_positions
UNION ALL SELECT 'ledger_balance', batch_id, imbalance, source_files FROM gold_ledger_balance
UNION ALL SELECT 'reconciliation', batch_id, amount_dropped, NULL FROM gold_reconciliation
