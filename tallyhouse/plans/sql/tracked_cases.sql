-- The cases in a table "findings", which holds the current exceptions of the runs 0, 1 and 2.
SELECT
    kind, payment_id, business_date, participant_type, participant_id,
    min(run) AS opened_in, arg_min(problem, run) AS first_problem, arg_max(problem, run) AS last_problem,
    if(max(run) = 2, 'OPEN', 'RESOLVED') AS status, nullif(max(run) + 1, 3) AS resolved_in,
    list(run ORDER BY run) = [0, 2] AS reopened
FROM findings
GROUP BY ALL
