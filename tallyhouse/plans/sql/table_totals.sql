-- The row count and control total of every table in the three layers.
WITH stored AS (
    SELECT 'BRONZE' AS layer, dataset, amount FROM bronze_rows
    UNION ALL SELECT 'QUARANTINE', dataset, amount FROM quarantined_rows
    UNION ALL SELECT 'SILVER', dataset, amount FROM silver_rows
)
SELECT
    layer, dataset AS table_name, coalesce(row_count, 0) AS row_count, coalesce(amount, 0) AS control_total,
    layer = 'BRONZE' OR published AS published
FROM (SELECT unnest(['BRONZE', 'QUARANTINE', 'SILVER']) AS layer, dataset, published FROM silver_build)
LEFT JOIN (SELECT layer, dataset, count(*) AS row_count, sum(amount) AS amount FROM stored GROUP BY ALL)
    USING (layer, dataset)
UNION ALL
SELECT 'GOLD', mart, row_count, control_total, published FROM gold_build
