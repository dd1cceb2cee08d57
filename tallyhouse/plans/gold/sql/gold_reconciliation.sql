SELECT
    bronze.dataset, bronze.batch_id,
    bronze.n AS bronze_rows, coalesce(bronze.amount, 0) AS bronze_amount,
    coalesce(silver.n, 0) AS silver_rows, coalesce(silver.amount, 0) AS silver_amount,
    coalesce(held.n, 0) AS quarantine_rows, coalesce(held.amount, 0) AS quarantine_amount,
    silver_rows + quarantine_rows AS rows_accounted,
    bronze_rows - rows_accounted AS rows_unaccounted,
    bronze_amount - silver_amount - quarantine_amount AS amount_dropped
FROM (SELECT dataset, batch_id, count(*) AS n, sum(amount) AS amount FROM bronze_rows GROUP BY ALL) AS bronze
LEFT JOIN (SELECT dataset, batch_id, count(*) AS n, sum(amount) AS amount FROM silver_rows GROUP BY ALL) AS silver
    ON silver.dataset = bronze.dataset AND silver.batch_id IS NOT DISTINCT FROM bronze.batch_id
LEFT JOIN (SELECT dataset, batch_id, count(*) AS n, sum(amount) AS amount FROM quarantined_rows GROUP BY ALL) AS held
    ON held.dataset = bronze.dataset AND held.batch_id IS NOT DISTINCT FROM bronze.batch_id
