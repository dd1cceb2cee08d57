WITH RECURSIVE queue AS (
    SELECT
        operation_id, payment_id, refund.amount, captured_amount,
        row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at, operation_id) AS turn,
        CASE
            WHEN payment.source_file IS NULL THEN 'NO_PAYMENT'
            WHEN refund.currency != payment.currency THEN 'CURRENCY_MISMATCH'
            WHEN status NOT IN ('SETTLED', 'REFUNDED') OR captured_amount IS NULL THEN 'NOT_SETTLED'
            WHEN coalesce(refund.amount, 0) <= 0 THEN 'NOT_POSITIVE'
        END AS refusal
    FROM distinct_operations AS refund
    LEFT JOIN silver_payments AS payment USING (payment_id)
    WHERE operation_type = 'REFUND'
),
granted AS (
    SELECT DISTINCT payment_id, 0::BIGINT AS turn, false AS accepted, 0::DECIMAL(24, 4) AS refunded FROM queue
    UNION ALL
    SELECT
        queue.payment_id, queue.turn,
        refusal IS NULL AND refunded + amount <= captured_amount AS fits,
        if(fits, refunded + amount, refunded)
    FROM granted
    JOIN queue ON queue.payment_id = granted.payment_id AND queue.turn = granted.turn + 1
)
SELECT
    operation_id, payment_id,
    coalesce(refusal, if(accepted, 'ACCEPTED', 'OVER_CAP')) AS verdict,
    refunded::DECIMAL(18, 4) AS refunded_after,
    accepted AND refunded = captured_amount AS completes
FROM queue
JOIN granted USING (payment_id, turn)
