-- The records of the contract-named files, header included as record 1, each as a list of fields.
SELECT
    * EXCLUDE (record),
    [
        nullif(if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || regexp_replace(record, '\r?\n$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM (
    SELECT * EXCLUDE (content, header, records), unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^\n])*\n?') AS records FROM landing_files)
    WHERE dataset IS NOT NULL
)
WHERE record NOT IN ('', chr(10), chr(13) || chr(10))
