SELECT child_column, missing_value, count(*) AS row_count
FROM (
    SELECT 'cards.account_id' AS child_column, account_id AS missing_value
    FROM cards ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'merchants.mcc', mcc
    FROM merchants ANTI JOIN merchant_categories USING (mcc)
    UNION ALL SELECT 'payment_operations.card_id', card_id
    FROM payment_operations ANTI JOIN cards USING (card_id)
    UNION ALL SELECT 'payment_operations.merchant_id', merchant_id
    FROM payment_operations ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'payment_operations.terminal_id', terminal_id
    FROM payment_operations ANTI JOIN listed_terminals USING (terminal_id)
    UNION ALL SELECT 'raw_payments.card_token', card_token
    FROM raw_payments ANTI JOIN cards USING (card_token)
    UNION ALL SELECT 'raw_payments.merchant_id', merchant_id
    FROM raw_payments ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'raw_payments.terminal_id', terminal_id
    FROM raw_payments ANTI JOIN listed_terminals USING (terminal_id)
    UNION ALL SELECT 'raw_ledger_entries.payment_id', payment_id
    FROM raw_ledger_entries ANTI JOIN raw_payments USING (payment_id)
    UNION ALL SELECT 'raw_clearing.payment_id', payment_id
    FROM raw_clearing ANTI JOIN raw_payments USING (payment_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
