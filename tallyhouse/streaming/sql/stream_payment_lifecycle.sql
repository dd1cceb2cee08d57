WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY occurred_at, audit_event_id) AS turn
    FROM distinct_events
    WHERE entity_type = 'PAYMENT'
),
walk AS (
    SELECT DISTINCT
        entity_id, 0::BIGINT AS turn, NULL::VARCHAR AS state, NULL::TIMESTAMP AS entered_at, 0::BIGINT AS accepted
    FROM queue
    UNION ALL
    SELECT
        queue.entity_id, queue.turn, coalesce(to_status, state), if(to_status IS NULL, entered_at, occurred_at),
        accepted + (to_status IS NOT NULL)::INTEGER
    FROM walk
    JOIN queue ON queue.entity_id = walk.entity_id AND queue.turn = walk.turn + 1
    LEFT JOIN legal_moves ON from_status IS NOT DISTINCT FROM state AND to_status = action
),
ends AS (
    SELECT DISTINCT ON (entity_id)
        *,
        entered_at + INTERVAL 168 HOUR AS deadline,
        coalesce(state = 'AUTHORIZED' AND deadline < (SELECT max(occurred_at) FROM audit_events), false) AS timed_out
    FROM walk
    ORDER BY turn DESC
)
SELECT
    entity_id AS payment_id,
    if(timed_out, 'EXPIRED', state) AS status,
    if(timed_out, deadline, entered_at) AS changed_at,
    accepted AS accepted_events,
    turn - accepted AS rejected_events,
    timed_out
FROM ends
