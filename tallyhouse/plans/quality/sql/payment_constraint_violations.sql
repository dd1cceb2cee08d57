SELECT *
FROM (
    SELECT
        payment_id,
        unnest([
            CASE WHEN amount <= 0 THEN 'AMOUNT_NOT_POSITIVE' END,
            CASE WHEN authorized_amount <= 0 THEN 'AUTHORIZED_RANGE' END,
            CASE WHEN captured_amount <= 0 OR (captured_amount IS NOT NULL AND authorized_amount IS NULL)
                THEN 'CAPTURED_RANGE' END,
            CASE WHEN coalesce(refunded_amount, -1) < 0 OR (refunded_amount > 0 AND captured_amount IS NULL)
                THEN 'REFUNDED_RANGE' END,
            CASE WHEN list_bool_or([
                    money % if(currency = 'JPY', 1, 0.01) != 0
                    FOR money IN [amount, authorized_amount, captured_amount, refunded_amount]])
                THEN 'MINOR_UNITS' END,
            CASE WHEN status IN ('CAPTURED', 'CLEARED', 'SETTLED') AND (captured_amount IS NULL OR captured_at IS NULL)
                THEN 'CAPTURE_MISSING' END,
            CASE WHEN status IN ('AUTHORIZED', 'CAPTURED', 'CLEARED', 'SETTLED')
                AND (authorized_amount IS NULL OR authorized_at IS NULL) THEN 'AUTHORIZATION_MISSING' END,
            CASE WHEN risk_decision NOT IN ('APPROVE', 'REVIEW', 'DECLINE') THEN 'RISK_DECISION' END,
            CASE WHEN risk_score NOT BETWEEN 0 AND 100 THEN 'RISK_SCORE' END,
            CASE WHEN NOT regexp_full_match(mcc, '[0-9]{4}') THEN 'MCC_SHAPE' END,
            CASE WHEN authorized_at < created_at OR captured_at < coalesce(authorized_at, 'infinity')
                THEN 'TIME_ORDER' END
        ]) AS violation,
        source_file
    FROM silver_payments
)
WHERE violation IS NOT NULL
