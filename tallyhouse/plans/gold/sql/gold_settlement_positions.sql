SELECT
    participant_id, participant_type, business_date, currency, batch_id,
    sum(gross_debits) AS gross_debits, sum(gross_credits) AS gross_credits, sum(net_amount) AS net_amount,
    sum(transaction_count)::BIGINT AS transaction_count,
    string_agg(DISTINCT source_file, ',' ORDER BY source_file) AS source_files
FROM silver_settlement
GROUP BY ALL
