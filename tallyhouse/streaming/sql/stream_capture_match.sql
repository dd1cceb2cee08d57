SELECT
    auth.operation_id AS authorization_id,
    capture.operation_id AS capture_id,
    auth.payment_id,
    (epoch_us(capture.occurred_at) - epoch_us(auth.occurred_at)) // 1000 AS delay_ms,
    auth.amount AS authorized_amount,
    if(capture_id IS NULL, NULL, coalesce(capture.amount, auth.amount)) AS captured_amount
FROM distinct_operations AS auth
LEFT JOIN (FROM distinct_operations WHERE operation_type = 'CAPTURE') AS capture
    ON capture.payment_id = auth.payment_id
    AND capture.occurred_at BETWEEN auth.occurred_at AND auth.occurred_at + INTERVAL 168 HOUR
WHERE auth.operation_type = 'AUTHORIZE' AND auth.approved
