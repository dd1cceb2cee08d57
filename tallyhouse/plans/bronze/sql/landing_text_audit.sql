SELECT
    file_name, dataset,
    strlen(content) AS byte_count,
    starts_with(content, chr(65279)) AS has_bom,
    contains(content, chr(13)) AS has_cr,
    ends_with(content, chr(10)) AS final_newline,
    coalesce(string_split(header, ',') = agreed, false) AS header_ok,
    header_ok AND final_newline AND NOT has_bom AND NOT has_cr AS conforms
FROM landing_files
