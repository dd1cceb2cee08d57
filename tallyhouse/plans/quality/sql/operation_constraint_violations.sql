SELECT *
FROM (
    SELECT
        operation_id,
        unnest([
            CASE WHEN operation_type NOT IN ('AUTHORIZE', 'CAPTURE', 'CLEAR', 'SETTLE', 'REFUND', 'REVERSE')
                THEN 'UNKNOWN_TYPE' END,
            CASE WHEN operation_type IN ('AUTHORIZE', 'REFUND') AND amount IS NULL THEN 'AMOUNT_MISSING' END,
            CASE WHEN amount <= 0 THEN 'AMOUNT_NOT_POSITIVE' END,
            CASE WHEN currency IS NOT NULL AND amount % if(currency = 'JPY', 1, 0.01) != 0 THEN 'MINOR_UNITS' END,
            CASE WHEN NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'CURRENCY_SHAPE' END,
            CASE WHEN operation_type = 'AUTHORIZE' AND approved = (auth_code IS NULL) THEN 'AUTH_CODE' END,
            CASE WHEN operation_type IN ('REFUND', 'REVERSE') AND reason IS NULL THEN 'REASON_MISSING' END,
            CASE WHEN length(reason) > 200 THEN 'REASON_TOO_LONG' END
        ]) AS violation,
        payment_id, operation_type
    FROM distinct_operations
)
WHERE violation IS NOT NULL
