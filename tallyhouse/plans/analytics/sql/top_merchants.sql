SELECT
    month_start, currency,
    (row_number() OVER (PARTITION BY month_start, currency ORDER BY gross_amount DESC, merchant_id))::INTEGER AS place,
    merchant_id, gross_amount, transaction_count
FROM (
    SELECT
        date_trunc('month', business_date)::DATE AS month_start, currency, merchant_id,
        sum(gross_amount) AS gross_amount, count(*) AS transaction_count
    FROM silver_clearing
    WHERE COLUMNS(['merchant_id', 'business_date', 'currency', 'gross_amount']) IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
