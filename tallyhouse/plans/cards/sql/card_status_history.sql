WITH RECURSIVE queue AS (
    SELECT
        card_id, action, actor_type, occurred_at,
        row_number() OVER (PARTITION BY card_id ORDER BY occurred_at, audit_event_id) AS turn
    FROM distinct_events
    JOIN cards ON entity_type = 'CARD' AND entity_id = card_id AND occurred_at >= created_at
),
walk AS (
    SELECT card_id, 0::BIGINT AS turn, true AS moved, 1 AS period_no, 'ACTIVE' AS status, created_at AS valid_from
    FROM cards
    UNION ALL
    SELECT
        queue.card_id, queue.turn,
        CASE action
            WHEN 'ACTIVE' THEN status = 'BLOCKED'
            WHEN 'BLOCKED' THEN status = 'ACTIVE'
            WHEN 'EXPIRED' THEN status IN ('ACTIVE', 'BLOCKED') AND actor_type = 'SYSTEM'
            WHEN 'CANCELLED' THEN status != 'CANCELLED'
            ELSE false
        END AS allowed,
        period_no + allowed::INTEGER, if(allowed, action, status), if(allowed, occurred_at, valid_from)
    FROM walk
    JOIN queue ON queue.card_id = walk.card_id AND queue.turn = walk.turn + 1
)
SELECT
    card_id, period_no, status, valid_from,
    lead(valid_from) OVER (PARTITION BY card_id ORDER BY period_no) AS valid_to,
    count(*) FILTER (NOT moved) AS rejected_events
FROM walk
GROUP BY card_id, period_no, status, valid_from
