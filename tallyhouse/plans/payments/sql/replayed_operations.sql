-- Operations applied one at a time. Each row holds the verdict on one and its payment's state after it.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at, operation_id) AS turn
    FROM distinct_operations
),
replay AS (
    SELECT DISTINCT
        payment_id, 0::BIGINT AS turn, NULL::VARCHAR AS operation_id, NULL::VARCHAR AS verdict, NULL::VARCHAR AS status,
        NULL::TIMESTAMP AS created_at, NULL::VARCHAR AS own_currency, NULL::DECIMAL(18, 4) AS requested,
        NULL::DECIMAL(18, 4) AS captured, 0::DECIMAL(24, 4) AS refunded
    FROM queue
    UNION ALL
    SELECT
        payment_id, turn, operation_id, verdict,
        CASE done
            WHEN 'AUTHORIZE' THEN CASE approved WHEN true THEN 'AUTHORIZED' WHEN false THEN 'DECLINED' ELSE 'FAILED' END
            WHEN 'CAPTURE' THEN 'CAPTURED'
            WHEN 'CLEAR' THEN 'CLEARED'
            WHEN 'SETTLE' THEN 'SETTLED'
            WHEN 'REVERSE' THEN 'REVERSED'
            WHEN 'REFUND' THEN if(refunded + amount = captured, 'REFUNDED', status)
            ELSE status
        END,
        if(done = 'AUTHORIZE', occurred_at, created_at),
        if(done = 'AUTHORIZE', currency, own_currency),
        if(done = 'AUTHORIZE', amount, requested),
        if(done = 'CAPTURE', coalesce(amount, requested), captured),
        if(done = 'REFUND', refunded + amount, refunded)
    FROM (
        SELECT
            queue.*, status, created_at, own_currency, requested, captured, refunded,
            CASE
                WHEN operation_type NOT IN ('AUTHORIZE', 'CAPTURE', 'CLEAR', 'SETTLE', 'REFUND', 'REVERSE')
                    OR amount <= 0
                    OR (operation_type IN ('AUTHORIZE', 'REFUND') AND amount IS NULL)
                    OR (operation_type = 'AUTHORIZE' AND currency IS NULL) THEN 'VALIDATION_FAILED'
                WHEN status IS NULL THEN if(operation_type = 'AUTHORIZE', 'ACCEPTED', 'ENTITY_NOT_FOUND')
                WHEN currency != own_currency THEN 'CURRENCY_MISMATCH'
                WHEN (operation_type = 'CAPTURE'
                        AND (occurred_at > created_at + INTERVAL 168 HOUR OR amount > requested))
                    OR (operation_type = 'REFUND' AND status = 'SETTLED' AND refunded + amount > captured)
                    THEN 'BUSINESS_RULE_VIOLATION'
                WHEN status || ' ' || operation_type IN (
                    'AUTHORIZED CAPTURE', 'CAPTURED CLEAR', 'CLEARED SETTLE', 'SETTLED REFUND', 'AUTHORIZED REVERSE',
                    'CAPTURED REVERSE') THEN 'ACCEPTED'
                ELSE 'INVALID_STATE_TRANSITION'
            END AS outcome,
            outcome AS verdict,
            if(outcome = 'ACCEPTED', operation_type, NULL) AS done
        FROM replay
        JOIN queue ON queue.payment_id = replay.payment_id AND queue.turn = replay.turn + 1
    )
)
SELECT * FROM replay WHERE turn > 0
