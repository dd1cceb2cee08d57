SELECT
    merchant_id, business_date, currency, batch_id,
    count(*) AS transaction_count,
    count(*) FILTER (transaction_type = 'PURCHASE') AS purchase_count,
    count(*) FILTER (transaction_type = 'REFUND') AS refund_count,
    sum(gross_amount) AS gross_amount, sum(interchange_fee) AS interchange_fee, sum(scheme_fee) AS scheme_fee,
    sum(acquirer_margin) AS acquirer_margin, sum(net_to_merchant) AS net_to_merchant,
    string_agg(DISTINCT source_file, ',' ORDER BY source_file) AS source_files
FROM silver_clearing
GROUP BY ALL
