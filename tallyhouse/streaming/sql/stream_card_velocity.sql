SELECT
    card_id, window_start,
    count(*) AS authorization_count,
    sum(if(currency = 'JPY' AND amount > 0, amount, 0)) AS jpy_value,
    count(*) > 10 AS over_limit
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, occurred_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM distinct_operations
    WHERE operation_type = 'AUTHORIZE' AND card_id IS NOT NULL
)
GROUP BY ALL
