-- Each landing file as one text, with what its name states if that is a contract name.
SELECT
    file_name, content, layout.*,
    name.batch_id, name.file_version,
    regexp_replace(regexp_extract(content, '^\x{FEFF}?([^\n]*\n?)', 1), '\r?\n$', '') AS header
FROM (
    SELECT
        file_name,
        string_agg(line_text, '' ORDER BY line_no) AS content,
        regexp_extract(
            file_name, '^([a-z_]+)_\d{4}-\d\d-\d\d_(B\d{11})_v(\d+)[.]csv$', ['dataset', 'batch_id', 'file_version']
        ) AS name
    FROM landing_lines
    GROUP BY file_name
)
LEFT JOIN contract_layouts AS layout ON layout.dataset = name.dataset
