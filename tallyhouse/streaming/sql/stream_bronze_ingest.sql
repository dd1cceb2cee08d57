SELECT
    dataset, source_file, streamed,
    count(*) AS row_count, count(*) FILTER (rescued) AS rows_rescued, coalesce(sum(amount), 0) AS amount_total
FROM (
    SELECT dataset, source_file, false AS streamed, rescued_data IS NOT NULL AS rescued, amount FROM bronze_rows
    UNION ALL SELECT dataset, source_file, true, rescued, as_money(main) FROM ingested_records
)
GROUP BY ALL
