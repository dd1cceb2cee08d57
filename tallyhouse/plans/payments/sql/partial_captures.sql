SELECT
    merchant_id, currency,
    count(*) AS capture_count,
    count(*) FILTER (captured_amount < authorized_amount) AS partial_count,
    sum(authorized_amount) AS authorized_amount,
    sum(authorized_amount) - sum(captured_amount) AS unused_amount
FROM silver_payments
WHERE captured_amount IS NOT NULL AND authorized_amount IS NOT NULL
GROUP BY merchant_id, currency
HAVING partial_count > 0
