SELECT
    computed_date, business_date AS stated_date,
    count(*) AS payment_count,
    count(*) FILTER (rolled) AS rolled_count,
    computed_date - INTERVAL 11 HOUR AS window_start,
    computed_date + INTERVAL 13 HOUR AS window_end,
    coalesce(computed_date = business_date, false) AS agrees
FROM (
    SELECT
        business_date,
        created_at + INTERVAL 9 HOUR AS in_tokyo,
        hour(in_tokyo) >= 22 AS rolled,
        in_tokyo::DATE + rolled::INTEGER AS computed_date
    FROM silver_payments
    WHERE created_at IS NOT NULL
)
GROUP BY computed_date, business_date
