SELECT
    payment_id, amount, payment.currency, card_id, card.status AS card_status, customer_id,
    accounts.status AS account_status, legal_name, merchants.status AS merchant_status, merchants.mcc AS merchant_mcc,
    category_name,
    (
        SELECT min(terminal_ref)
        FROM listed_terminals
        WHERE merchant_id = payment.merchant_id AND terminal_id = payment.terminal_id
    ) AS terminal_ref
FROM silver_payments AS payment
LEFT JOIN (SELECT DISTINCT ON (card_token) * FROM cards ORDER BY card_id) AS card USING (card_token)
LEFT JOIN accounts USING (account_id)
LEFT JOIN merchants USING (merchant_id)
LEFT JOIN merchant_categories ON merchant_categories.mcc = merchants.mcc
