SELECT
    business_date, currency,
    'B' || strftime(business_date, '%Y%m%d') || '001' AS batch_id,
    count(*) FILTER (transaction_type = 'PURCHASE') AS purchase_count,
    count(*) FILTER (transaction_type = 'REFUND') AS refund_count,
    sum(if(transaction_type = 'PURCHASE', gross_amount, 0)) AS purchases,
    sum(if(transaction_type = 'REFUND', gross_amount, 0)) AS adjustments,
    sum(interchange_fee) AS interchange_fee, sum(scheme_fee) AS scheme_fee,
    sum(acquirer_margin) AS acquirer_margin, sum(net_to_merchant) AS net_to_merchant
FROM clearable_rows
GROUP BY ALL
