SELECT * EXCLUDE (rescued_data, reason) REPLACE (
    as_money(gross_amount) AS gross_amount, as_money(interchange_fee) AS interchange_fee,
    as_money(scheme_fee) AS scheme_fee, as_money(acquirer_margin) AS acquirer_margin,
    as_money(net_to_merchant) AS net_to_merchant, as_date(business_date) AS business_date,
    as_time(cleared_at) AS cleared_at, as_integer(schema_version) AS schema_version)
FROM (
    SELECT DISTINCT ON (clearing_record_id) *
    FROM judged_clearing
    WHERE reason IS NULL
    ORDER BY ingested_at DESC, source_file, COLUMNS(*) NULLS FIRST
)
