SELECT * EXCLUDE (rescued_data, reason) REPLACE (
    as_date(business_date) AS business_date, as_money(gross_debits) AS gross_debits,
    as_money(gross_credits) AS gross_credits, as_money(net_amount) AS net_amount,
    as_integer(transaction_count) AS transaction_count, as_time(executed_at) AS executed_at,
    as_integer(schema_version) AS schema_version)
FROM (
    SELECT DISTINCT ON (participant_id, participant_type, as_date(business_date)) *
    FROM judged_settlement
    WHERE reason IS NULL
    ORDER BY ingested_at DESC, source_file, COLUMNS(*) NULLS FIRST
)
