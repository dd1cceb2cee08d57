-- The records that ingestion appends to Bronze.
SELECT
    dataset, file_name AS source_file, fields, len(fields) != len(agreed) AS rescued,
    fields[list_position(agreed, main_amount)] AS main
FROM landing_records
WHERE record_no > 1 AND file_name IN (SELECT file_name FROM bronze_ingest WHERE verdict = 'INGESTED')
