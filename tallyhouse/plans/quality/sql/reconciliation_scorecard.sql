SELECT check_no, check_name, offenders::BIGINT AS offenders, if(offenders = 0, 'PASS', 'FAIL') AS verdict
FROM (
    SELECT 1 AS check_no, 'COUNT' AS check_name, count(*) AS offenders
    FROM redelivery_parity WHERE file_rows != raw_rows
    UNION ALL SELECT 2, 'SUM', count(*) FROM gold_reconciliation WHERE amount_dropped != 0
    UNION ALL SELECT 3, 'BALANCE', count(*) FROM unbalanced_journals
    UNION ALL SELECT 4, 'COVERAGE', count(*) FROM clearing_coverage WHERE problem = 'NOT_IN_CLEARING'
    UNION ALL SELECT 5, 'CONSERVATION', count(*) FROM settlement_conservation WHERE NOT conserved
    UNION ALL SELECT 6, 'FEE_INTEGRITY', count(*) FROM quarantine_clearing WHERE reason = 'FEE_RECONCILIATION_FAILED'
    UNION ALL SELECT 7, 'LINEAGE', count(*)
    FROM mart_rows WHERE mart != 'reconciliation' AND coalesce(batch_id, '') = ''
    UNION ALL SELECT 8, 'IDEMPOTENCY', count(*)
    FROM (SELECT 1 FROM bronze_rows GROUP BY dataset, source_file HAVING count(DISTINCT ingested_at) > 1)
    UNION ALL SELECT 9, 'MASKING', coalesce(sum(whole_hits), 0) FROM raw_pan_scan WHERE layer = 'SILVER'
)
