WITH files AS (SELECT file_name, dataset FROM bronze_ingest WHERE verdict = 'SKIPPED'),
sent AS (
    SELECT file_name, fields, as_money(main) AS amount
    FROM (SELECT *, fields[list_position(agreed, main_amount)] AS main FROM landing_records)
    SEMI JOIN files USING (file_name)
    WHERE record_no > 1
),
stored AS (
    SELECT file_name, fields, amount
    FROM bronze_rows AS bronze
    JOIN files ON source_file = file_name AND bronze.dataset = files.dataset
),
sent_only AS (FROM sent EXCEPT ALL FROM stored),
stored_only AS (FROM stored EXCEPT ALL FROM sent),
figures AS (
    SELECT
        *,
        (SELECT count(*) FROM sent WHERE file_name = files.file_name) AS file_rows,
        (SELECT count(*) FROM stored WHERE file_name = files.file_name) AS raw_rows,
        (SELECT coalesce(sum(amount), 0) FROM sent WHERE file_name = files.file_name) AS file_amount,
        (SELECT coalesce(sum(amount), 0) FROM stored WHERE file_name = files.file_name) AS raw_amount,
        (SELECT count(*) FROM sent_only WHERE file_name = files.file_name) AS only_in_file,
        (SELECT count(*) FROM stored_only WHERE file_name = files.file_name) AS only_in_raw
    FROM files
)
SELECT *, only_in_file = 0 AND only_in_raw = 0 AS identical FROM figures
