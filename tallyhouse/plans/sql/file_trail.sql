-- Each contract-named landing file with its rows in every layer, once the raw tables hold what was ingested of them.
WITH layers AS (
    SELECT file_name, 'source' AS layer, as_money(main) AS amount
    FROM (SELECT *, fields[list_position(agreed, main_amount)] AS main FROM landing_records WHERE record_no > 1)
    UNION ALL SELECT source_file, 'bronze', NULL FROM bronze_rows
    UNION ALL SELECT source_file, 'quarantine', NULL FROM quarantined_rows
    UNION ALL SELECT source_file, 'silver', amount FROM silver_payments
    UNION ALL SELECT source_file, 'silver', amount FROM silver_ledger_entries
    UNION ALL SELECT source_file, 'silver', gross_amount FROM silver_clearing
    UNION ALL SELECT source_file, 'silver', net_amount FROM silver_settlement
    UNION ALL SELECT unnest(string_split(source_files, ',')), 'gold', NULL FROM mart_rows
)
SELECT
    file_name, files.dataset, if(verdict = 'REJECTED', verdict, 'INGESTED') AS verdict, late,
    count(*) FILTER (layer = 'source') AS source_rows,
    coalesce(sum(amount) FILTER (layer = 'source'), 0) AS source_amount,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'quarantine') AS quarantine_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    coalesce(sum(amount) FILTER (layer = 'silver'), 0) AS silver_amount,
    count(*) FILTER (layer = 'gold') AS gold_rows
FROM bronze_ingest AS files
JOIN late_files USING (file_name)
LEFT JOIN layers USING (file_name)
GROUP BY ALL
