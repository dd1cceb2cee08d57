WITH requests AS (
    SELECT
        *,
        (occurred_at + INTERVAL 11 HOUR)::DATE AS day,
        if(currency = 'JPY' AND amount > 0, amount, 0) AS yen
    FROM distinct_operations
    WHERE operation_type = 'AUTHORIZE' AND card_id IS NOT NULL
),
screened AS (
    SELECT
        operation_id, card_id,
        count(*) OVER (PARTITION BY card_id ORDER BY epoch_us(occurred_at) RANGE 3599999999 PRECEDING) AS hour_count,
        sum(yen) OVER (PARTITION BY card_id, day ORDER BY occurred_at) AS day_value,
        yen > 1000000 AS too_large,
        hour_count > 10 AS too_often,
        day_value > 2000000 AS too_much,
        status IS DISTINCT FROM 'ACTIVE' OR [year(day), month(day)] > [expiry_year, expiry_month] AS bad_card,
        least(100, 50 * too_large::INTEGER + 40 * too_often::INTEGER + 40 * too_much::INTEGER + 100 * bad_card::INTEGER)
            AS risk_score
    FROM requests
    LEFT JOIN cards USING (card_id)
)
SELECT
    operation_id, card_id, hour_count, day_value,
    concat_ws(
        ',', if(too_large, 'AMOUNT_CEILING', NULL), if(too_often, 'VELOCITY_COUNT', NULL),
        if(too_much, 'VELOCITY_VALUE', NULL), if(bad_card, 'CARD_NOT_USABLE', NULL)
    ) AS rules_fired,
    CASE WHEN risk_score = 0 THEN 'APPROVE' WHEN risk_score < 80 THEN 'REVIEW' ELSE 'DECLINE' END AS decision,
    risk_score
FROM screened
