WITH RECURSIVE mentions AS (SELECT DISTINCT payment_id, correlation_id FROM payment_operations),
spread (payment_id, group_id) USING KEY (payment_id) AS (
    SELECT DISTINCT payment_id, payment_id FROM mentions
    UNION ALL
    SELECT payment_id, min(offered)
    FROM (SELECT correlation_id, min(group_id) AS offered FROM spread JOIN mentions USING (payment_id) GROUP BY ALL)
    JOIN mentions USING (correlation_id)
    JOIN recurring.spread AS known USING (payment_id)
    WHERE offered < known.group_id
    GROUP BY payment_id
)
SELECT payment_id, group_id, group_payments, group_correlations, group_payments * group_correlations = 1 AS traceable
FROM spread
JOIN (
    SELECT group_id, count(DISTINCT payment_id) AS group_payments, count(DISTINCT correlation_id) AS group_correlations
    FROM spread
    JOIN mentions USING (payment_id)
    GROUP BY ALL
) USING (group_id)
