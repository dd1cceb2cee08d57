WITH files AS (
    SELECT
        file_name,
        sum(ingested)::BIGINT AS rows_ingested,
        regexp_extract(
            file_name,
            '^(payments|ledger_entries|clearing|settlement)_(\d{4}-\d\d-\d\d)_(B\d{11})_v\d+[.]csv$',
            ['dataset', 'day', 'batch_id']
        ) AS name,
        regexp_replace(file_name, '.*_B(\d{4})(\d\d)(\d\d).*', '\1-\2-\3') AS batch_day
    FROM (SELECT file_name, 0 AS ingested FROM landing_lines UNION ALL SELECT source_file, 1 FROM bronze_rows)
    GROUP BY file_name
)
SELECT
    file_name, name.dataset, name.batch_id,
    as_date(name.day) AS file_date,
    as_date(batch_day) AS batch_date,
    coalesce(file_date < batch_date, false) AS late,
    if(late, file_date + 1, file_date) AS booked_date,
    rows_ingested
FROM files
WHERE name.dataset != ''
