SELECT
    dataset, row_number() OVER in_order - 1 AS version, ingested_at, source_file, rows_added,
    (sum(rows_added) OVER in_order)::BIGINT AS rows_total
FROM (SELECT dataset, ingested_at, source_file, count(*) AS rows_added FROM bronze_rows GROUP BY ALL)
WINDOW in_order AS (PARTITION BY dataset ORDER BY ingested_at, source_file)
