SELECT
    *,
    CASE
        WHEN clearing_net != payment_net AND ledger_net != payment_net THEN 'BOTH_DIFFER'
        WHEN clearing_net != payment_net THEN 'CLEARING_DIFFERS'
        WHEN ledger_net != payment_net THEN 'LEDGER_DIFFERS'
        ELSE 'MATCHED'
    END AS verdict
FROM (
    SELECT
        payment_id, currency,
        coalesce(captured_amount, 0)::DECIMAL(38, 4) - coalesce(refunded_amount, 0) AS payment_net,
        (
            SELECT coalesce(sum(gross_amount), 0)
            FROM silver_clearing
            WHERE payment_id = payment.payment_id AND currency = payment.currency
        ) AS clearing_net,
        (
            SELECT coalesce(sum(if(direction = 'DEBIT', amount, -amount)), 0)
            FROM silver_ledger_entries
            WHERE payment_id = payment.payment_id AND currency = payment.currency
                AND account_code = 'DUE_FROM_ISSUER' AND journal_type IN ('CAPTURE', 'REFUND', 'REVERSAL')
        ) AS ledger_net
    FROM silver_payments AS payment
    WHERE status IN ('CLEARED', 'SETTLED', 'REFUNDED')
)
