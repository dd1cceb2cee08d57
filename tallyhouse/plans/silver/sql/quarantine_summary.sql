SELECT dataset, source_file, reason, rows_quarantined, file_rows, rows_quarantined / file_rows AS share
FROM (SELECT dataset, source_file, reason, count(*) AS rows_quarantined FROM quarantined_rows GROUP BY ALL)
JOIN (SELECT dataset, source_file, count(*) AS file_rows FROM bronze_rows GROUP BY ALL) USING (dataset, source_file)
