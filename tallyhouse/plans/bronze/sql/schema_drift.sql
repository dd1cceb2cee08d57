SELECT
    file_name, dataset, file_version,
    CASE
        WHEN found = agreed THEN 'NONE'
        WHEN found[:len(agreed)] = agreed THEN 'APPENDED'
        WHEN NOT list_has_all(found, agreed) THEN 'REMOVED'
        ELSE 'REORDERED'
    END AS drift,
    coalesce(array_to_string([name FOR name IN found IF name NOT IN agreed], ','), '') AS added_columns,
    coalesce(array_to_string([name FOR name IN agreed IF name NOT IN found], ','), '') AS missing_columns,
    drift IN ('REMOVED', 'REORDERED') AND file_version = '1' AS needs_version_bump
FROM (SELECT *, string_split(header, ',') AS found FROM landing_files)
WHERE dataset IS NOT NULL
