SELECT *
FROM (
    SELECT
        audit_event_id, entity_id AS payment_id,
        lag(action) OVER (PARTITION BY entity_id ORDER BY occurred_at, audit_event_id) AS from_status,
        action AS to_status, occurred_at
    FROM distinct_events
    WHERE entity_type = 'PAYMENT'
) AS step
ANTI JOIN legal_moves AS move
    ON move.from_status IS NOT DISTINCT FROM step.from_status AND move.to_status = step.to_status
