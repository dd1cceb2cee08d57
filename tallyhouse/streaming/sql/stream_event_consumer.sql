SELECT
    audit_event_id, entity_type, entity_id, action, occurred_at,
    CASE
        WHEN payload IS NOT NULL AND json_type(TRY_CAST(payload AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'BAD_PAYLOAD'
        WHEN entity_type = 'PAYMENT' AND action NOT IN (SELECT to_status FROM legal_moves) THEN 'UNKNOWN_ACTION'
        ELSE 'PROCESSED'
    END AS outcome
FROM distinct_events
