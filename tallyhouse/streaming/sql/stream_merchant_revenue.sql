SELECT
    merchant_id, business_date, currency,
    sum(transaction_count)::BIGINT AS transaction_count, sum(refund_count)::BIGINT AS refund_count,
    sum(gross_amount) AS gross_amount, sum(net_to_merchant) AS net_to_merchant
FROM gold_merchant_revenue
GROUP BY ALL
