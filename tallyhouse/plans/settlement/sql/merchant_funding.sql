SELECT
    merchant_id, currency, settlement_date,
    sum(net_to_merchant) AS payout,
    count(*) AS record_count,
    min(business_date) AS first_business_date,
    max(business_date) AS last_business_date
FROM silver_clearing
JOIN banking_days USING (business_date)
WHERE merchant_id IS NOT NULL AND currency IS NOT NULL AND net_to_merchant IS NOT NULL
GROUP BY ALL
