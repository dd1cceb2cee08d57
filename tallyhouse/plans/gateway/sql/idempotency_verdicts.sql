WITH RECURSIVE calls AS (
    SELECT
        request_id, received_at, completed_at, endpoint, idempotency_key,
        coalesce(length(idempotency_key) <= 255 AND NOT regexp_full_match(idempotency_key, '[[:space:]]*'), false)
            AS usable,
        [
            CASE WHEN json_type(member) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN member::DOUBLE::VARCHAR
                ELSE coalesce(member::VARCHAR, 'null') END
            FOR member IN json_extract(document, ['cardId', 'merchantId', 'terminalId', 'amount', 'currency', 'reason'])
        ] AS meaning,
        row_number() OVER (PARTITION BY idempotency_key, endpoint ORDER BY received_at, request_id) AS turn
    FROM request_documents
    WHERE starts_with(endpoint, 'POST /payments')
),
walk AS (
    SELECT request_id, idempotency_key, endpoint, turn, request_id AS claim_id, received_at AS claimed_at
    FROM calls
    WHERE usable AND turn = 1
    UNION ALL
    SELECT
        calls.request_id, idempotency_key, endpoint, calls.turn,
        if(received_at > claimed_at + INTERVAL 24 HOUR, calls.request_id, claim_id),
        if(received_at > claimed_at + INTERVAL 24 HOUR, received_at, claimed_at)
    FROM walk
    JOIN calls USING (idempotency_key, endpoint)
    WHERE calls.turn = walk.turn + 1
)
SELECT
    calls.request_id,
    CASE
        WHEN NOT calls.usable THEN 'INVALID_KEY'
        WHEN claim_id = calls.request_id THEN 'NEW'
        WHEN claim.meaning != calls.meaning THEN 'CONFLICT'
        WHEN claim.completed_at IS NULL OR claim.completed_at > calls.received_at THEN 'IN_PROGRESS'
        ELSE 'REPLAY'
    END AS verdict,
    claim_id AS claim_request_id
FROM calls
LEFT JOIN walk ON walk.request_id = calls.request_id
LEFT JOIN calls AS claim ON claim.request_id = claim_id
