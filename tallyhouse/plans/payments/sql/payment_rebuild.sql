WITH accepted AS (
    FROM distinct_operations
    WHERE operation_id IN (SELECT operation_id FROM replayed_operations WHERE verdict = 'ACCEPTED')
)
SELECT
    payment_id, status, auth.card_id, auth.merchant_id, auth.amount, auth.currency,
    if(auth.approved, auth.amount, NULL) AS authorized_amount,
    captured AS captured_amount,
    refunded::DECIMAL(18, 4) AS refunded_amount,
    if(status = 'REVERSED', coalesce(captured, auth.amount), NULL) AS reversed_amount,
    created_at,
    capture.occurred_at AS captured_at
FROM (SELECT DISTINCT ON (payment_id) * FROM replayed_operations ORDER BY turn DESC)
JOIN (FROM accepted WHERE operation_type = 'AUTHORIZE') AS auth USING (payment_id)
LEFT JOIN (FROM accepted WHERE operation_type = 'CAPTURE') AS capture USING (payment_id)
