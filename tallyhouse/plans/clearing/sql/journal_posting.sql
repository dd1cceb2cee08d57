WITH payments AS (
    SELECT payment.*, interchange_fee, scheme_fee
    FROM silver_payments AS payment
    JOIN payment_splits USING (payment_id)
    WHERE transaction_type = 'PURCHASE' AND payment.captured_amount > 0
),
legs AS (
    SELECT
        payment_id, 'CAPTURE' AS journal_type, unnest(['DUE_FROM_ISSUER', 'DUE_TO_ACQUIRER']) AS account_code,
        unnest(['DEBIT', 'CREDIT']) AS direction, captured_amount AS amount, currency, business_date
    FROM payments
    UNION ALL
    SELECT
        payment_id, 'CLEARING', unnest(['DUE_TO_ACQUIRER', 'DUE_FROM_ISSUER', 'SCHEME_FEE_REVENUE']),
        unnest(['DEBIT', 'CREDIT', 'CREDIT']), unnest([interchange_fee + scheme_fee, interchange_fee, scheme_fee]),
        currency, business_date
    FROM payments WHERE status IN ('CLEARED', 'SETTLED', 'REFUNDED')
    UNION ALL
    SELECT
        payment_id, 'REFUND', unnest(['DUE_TO_ACQUIRER', 'DUE_FROM_ISSUER']), unnest(['DEBIT', 'CREDIT']),
        refunded_amount, currency, business_date
    FROM payments WHERE refunded_amount > 0
    UNION ALL
    SELECT
        payment_id, 'REVERSAL', unnest(['DUE_TO_ACQUIRER', 'DUE_FROM_ISSUER']), unnest(['DEBIT', 'CREDIT']),
        captured_amount, currency, business_date
    FROM payments WHERE status = 'REVERSED'
)
SELECT * REPLACE (amount::DECIMAL(18, 4) AS amount)
FROM legs
ANTI JOIN silver_ledger_entries USING (payment_id, journal_type)
