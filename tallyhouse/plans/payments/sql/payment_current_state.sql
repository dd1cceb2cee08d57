SELECT
    payment_id,
    actions[-1] AS audit_status,
    changed_at,
    status AS export_status,
    coalesce(audit_status IN ('DECLINED', 'REVERSED', 'EXPIRED', 'REFUNDED', 'FAILED'), false) AS is_terminal,
    CASE
        WHEN actions IS NULL THEN 'NOT_AUDITED'
        WHEN status IS NULL THEN 'NOT_EXPORTED'
        WHEN status = audit_status THEN 'CURRENT'
        WHEN status IN actions THEN 'STALE'
        ELSE 'CONFLICT'
    END AS verdict
FROM (
    SELECT
        entity_id AS payment_id,
        list(action ORDER BY occurred_at, audit_event_id) AS actions,
        max(occurred_at) AS changed_at
    FROM audit_events
    WHERE entity_type = 'PAYMENT' AND action IN (SELECT to_status FROM legal_moves)
    GROUP BY ALL
)
FULL JOIN silver_payments USING (payment_id)
