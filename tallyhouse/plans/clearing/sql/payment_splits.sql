-- For every payment, the split of its captured amount and, negated, that of its refunds if it has any.
SELECT
    payment_id, status, captured_amount, captured_at, transaction_type, cleared_at, currency,
    (cleared_at + INTERVAL 11 HOUR)::DATE AS business_date,
    (sign * gross)::DECIMAL(18, 4) AS gross_amount,
    (sign * fees[2])::DECIMAL(18, 4) AS interchange_fee,
    (sign * fees[3])::DECIMAL(18, 4) AS scheme_fee,
    (sign * (fees[1] - fees[2] - fees[3]))::DECIMAL(18, 4) AS acquirer_margin,
    (sign * (gross - fees[1]))::DECIMAL(18, 4) AS net_to_merchant
FROM (
    SELECT
        *,
        [
            if(currency = 'JPY', round(gross * rate, 0), round(gross * rate, 2))
            FOR rate IN [coalesce(discount_rate, 0.033), coalesce(interchange_rate, 0.02), coalesce(scheme_rate, 0.003)]
        ] AS fees
    FROM (
        SELECT
            *, 'PURCHASE' AS transaction_type, 1 AS sign, captured_amount::DECIMAL(24, 4) AS gross,
            captured_at AS cleared_at
        FROM silver_payments
        UNION ALL
        SELECT *, 'REFUND', -1, refunded_amount, captured_at + INTERVAL 2 HOUR
        FROM silver_payments
        WHERE refunded_amount > 0
    )
    LEFT JOIN usable_rates USING (mcc)
)
