SELECT *, in_landing AND rows_without_batch = 0 AS traceable
FROM (
    SELECT
        mart, source_file,
        count(*) AS mart_rows,
        count(*) FILTER (coalesce(batch_id, '') = '') AS rows_without_batch,
        source_file IN (SELECT file_name FROM landing_lines) AS in_landing
    FROM (SELECT *, unnest(string_split(source_files, ',')) AS source_file FROM mart_rows)
    GROUP BY mart, source_file
)
