-- The first banking day after each business date that occurs in clearing.
SELECT business_date, min(day) AS settlement_date
FROM (
    SELECT business_date, business_date + unnest(range(1, 15))::INTEGER AS day
    FROM (SELECT DISTINCT business_date FROM silver_clearing)
)
WHERE isodow(day) <= 5 AND day NOT IN ('2026-03-20', '2026-04-29', '2026-05-04', '2026-05-05', '2026-05-06')
GROUP BY ALL
