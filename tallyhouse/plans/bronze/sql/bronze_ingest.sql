WITH contents AS (
    SELECT
        file_name,
        count(*) AS records,
        count(*) FILTER (len(fields) != len(agreed)) AS rescued,
        bool_or(
            fields[list_position(agreed, 'batch_id')] != batch_id
            OR fields[list_position(agreed, 'schema_version')] != file_version) AS mislabelled
    FROM landing_records
    WHERE record_no > 1
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        CASE
            WHEN dataset IS NULL THEN 'IGNORED'
            WHEN EXISTS (FROM bronze_rows WHERE source_file = file_name AND dataset = file.dataset) THEN 'SKIPPED'
            WHEN mislabelled THEN 'REJECTED'
            ELSE 'INGESTED'
        END AS verdict
    FROM landing_files AS file
    LEFT JOIN contents USING (file_name)
)
SELECT
    file_name, dataset, if(dataset IS NULL, NULL, batch_id) AS batch_id, verdict,
    if(verdict = 'INGESTED', coalesce(records, 0), 0) AS rows_ingested,
    if(verdict = 'INGESTED', coalesce(rescued, 0), 0) AS rows_rescued
FROM judged
