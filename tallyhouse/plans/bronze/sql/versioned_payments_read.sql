WITH headers AS (
    SELECT
        file_name,
        [coalesce(name, '') FOR name IN [regexp_replace(fields[1], '^\x{FEFF}', '')] || fields[2:]] AS names
    FROM landing_records
    WHERE record_no = 1
)
SELECT
    file_name AS source_file, file_version,
    fields[list_position(names, 'payment_id')] AS payment_id,
    fields[list_position(names, 'amount')] AS amount,
    fields[list_position(names, 'currency')] AS currency,
    fields[list_position(names, 'status')] AS status,
    fields[list_position(names, 'auth_code')] AS auth_code,
    coalesce(
        array_to_string([name || '=' || fields[place] FOR name, place IN names IF name NOT IN agreed], ';'), ''
    ) AS extras,
    len(fields) IS DISTINCT FROM len(names) AS malformed
FROM landing_records
LEFT JOIN headers USING (file_name)
WHERE dataset = 'payments' AND record_no > 1
