SELECT
    business_date, currency, card_scheme,
    count(*) AS payment_count,
    count(*) FILTER (status IN ('AUTHORIZED', 'CAPTURED', 'CLEARED', 'SETTLED')) AS authorized_count,
    count(*) FILTER (status IN ('DECLINED', 'REVERSED', 'EXPIRED', 'REFUNDED', 'FAILED')) AS terminal_count,
    count(*) FILTER (status = 'DECLINED') AS declined_count,
    declined_count / payment_count AS decline_rate,
    sum(amount) AS requested_amount,
    coalesce(sum(captured_amount), 0) AS captured_amount,
    coalesce(sum(refunded_amount), 0) AS refunded_amount
FROM silver_payments
GROUP BY ALL
