WITH decided AS (
    SELECT business_date, participant_type, participant_id, last(decision ORDER BY decided_at, approval_id) AS decision
    FROM settlement_approvals
    WHERE decision IN ('APPROVE', 'HOLD')
    GROUP BY ALL
),
answered AS (
    SELECT
        business_date, participant_type, participant_id,
        min(attempt) FILTER (outcome = 'PAID') AS paid_at_attempt,
        max(attempt - if(outcome = 'REFUSED', 0, 1)) AS attempts_over
    FROM transfer_results
    WHERE outcome IN ('PAID', 'REFUSED', 'TIMEOUT') AND attempt >= 1
    GROUP BY ALL
)
SELECT
    business_date, participant_type, participant_id, settlement_date, net_amount,
    CASE
        WHEN decision IS DISTINCT FROM 'APPROVE' THEN 'PENDING'
        WHEN paid_at_attempt <= 3 THEN 'EXECUTED'
        WHEN attempts_over >= 3 THEN 'FAILED'
        ELSE 'INSTRUCTED'
    END AS status,
    if(status = 'PENDING', 0, least(paid_at_attempt, coalesce(attempts_over, 0) + 1, 3)) AS attempts,
    CASE WHEN decision IS NULL THEN 'NO_DECISION' WHEN decision = 'HOLD' THEN 'ON_HOLD' END AS held_for
FROM settlement_run
LEFT JOIN decided USING (business_date, participant_type, participant_id)
LEFT JOIN answered USING (business_date, participant_type, participant_id)
