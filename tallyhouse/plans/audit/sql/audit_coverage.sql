SELECT
    payment_id, status,
    CASE WHEN events IS NULL THEN 'NOT_AUDITED' WHEN entered IS NULL THEN 'NO_OPERATION' ELSE 'AUDITED_AGAIN' END
        AS problem,
    coalesce(events, 0) AS event_count
FROM (SELECT DISTINCT payment_id, status_after AS status, true AS entered FROM operation_replay)
FULL JOIN (
    SELECT entity_id AS payment_id, action AS status, count(DISTINCT audit_event_id) AS events
    FROM audit_events
    WHERE entity_type = 'PAYMENT'
    GROUP BY ALL
) USING (payment_id, status)
WHERE status IN ('AUTHORIZED', 'CAPTURED', 'CLEARED', 'SETTLED', 'REVERSED', 'REFUNDED')
    AND (entered AND events = 1) IS NOT TRUE
