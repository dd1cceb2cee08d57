WITH records AS (
    SELECT 'payments' AS dataset, * FROM raw_payments
    UNION ALL BY NAME SELECT 'ledger_entries' AS dataset, * FROM raw_ledger_entries
    UNION ALL BY NAME SELECT 'clearing' AS dataset, * FROM raw_clearing
    UNION ALL BY NAME SELECT 'settlement' AS dataset, * FROM raw_settlement
),
judged AS (
    SELECT
        dataset, column_name, source_file,
        unnest([
            CASE WHEN content IN ('NULL', 'null', 'None', '-', '\N') THEN 'LITERAL_NULL' END,
            CASE WHEN in_yen AND contains(content, '.') AND regexp_matches(column_name, 'amount|fee|margin|^net|^gross')
                THEN 'JPY_FRACTION_TEXT' END,
            CASE WHEN ends_with(column_name, '_id') AND column_name != 'batch_id' AND NOT regexp_full_match(
                    content, '[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
                THEN 'NOT_UUID7' END
        ]) AS problem
    FROM (SELECT currency = 'JPY' AS in_yen, * EXCLUDE (rescued_data, ingested_at) FROM records)
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (in_yen, dataset, source_file))))
)
SELECT dataset, column_name, problem, count(*) AS value_count, min(source_file) AS first_file
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
