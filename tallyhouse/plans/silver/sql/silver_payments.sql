SELECT * EXCLUDE (rescued_data, broken, reason) REPLACE (
    as_money(amount) AS amount, as_money(authorized_amount) AS authorized_amount,
    as_money(captured_amount) AS captured_amount, as_money(refunded_amount) AS refunded_amount,
    as_integer(risk_score) AS risk_score, as_time(created_at) AS created_at,
    as_time(authorized_at) AS authorized_at, as_time(captured_at) AS captured_at,
    as_date(business_date) AS business_date, as_integer(schema_version) AS schema_version)
FROM (
    SELECT DISTINCT ON (payment_id) *
    FROM judged_payments
    WHERE reason IS NULL
    ORDER BY ingested_at DESC, source_file, COLUMNS(*) NULLS FIRST
)
