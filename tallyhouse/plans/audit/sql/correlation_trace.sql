SELECT
    origin, record_id, lower(trace) AS correlation_id,
    row_number() OVER (PARTITION BY lower(trace) ORDER BY happened_at NULLS LAST, origin, record_id) AS step,
    happened_at
FROM (
    SELECT 'API' AS origin, request_id::VARCHAR AS record_id, correlation_id AS trace, received_at AS happened_at
    FROM api_requests
    UNION SELECT 'AUDIT', audit_event_id, correlation_id, occurred_at FROM audit_events
    UNION SELECT 'CLEARING', clearing_record_id, correlation_id, cleared_at FROM silver_clearing
    UNION SELECT 'LEDGER', entry_id, correlation_id, posted_at FROM silver_ledger_entries
    UNION SELECT 'OPERATION', operation_id, correlation_id, occurred_at FROM payment_operations
    UNION SELECT 'PAYMENT', payment_id, correlation_id, created_at FROM silver_payments
)
WHERE trace IS NOT NULL
