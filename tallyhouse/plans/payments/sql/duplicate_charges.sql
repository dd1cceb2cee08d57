SELECT
    operation_id, payment_id,
    lag(payment_id) OVER sale AS earlier_payment_id,
    card_id, merchant_id, amount, currency,
    (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER sale)) // 1000 AS gap_ms,
    earlier_payment_id != payment_id AS new_payment
FROM distinct_operations
WHERE operation_type = 'AUTHORIZE' AND approved
    AND COLUMNS(['card_id', 'merchant_id', 'amount', 'currency']) IS NOT NULL
WINDOW sale AS (PARTITION BY card_id, merchant_id, amount, currency ORDER BY occurred_at, operation_id)
QUALIFY occurred_at <= lag(occurred_at) OVER sale + INTERVAL 10 MINUTE
