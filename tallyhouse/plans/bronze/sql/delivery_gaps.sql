SELECT dataset, min(day) AS first_missing, max(day) AS last_missing, count(*)::INTEGER AS days_missing
FROM (
    SELECT dataset, day, day - (row_number() OVER (PARTITION BY dataset ORDER BY day))::INTEGER AS run
    FROM (
        SELECT dataset, unnest(generate_series(earliest, latest, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT dataset, min(file_date) AS earliest, max(file_date) AS latest FROM late_files GROUP BY ALL)
        EXCEPT
        SELECT dataset, file_date FROM late_files
    )
)
GROUP BY dataset, run
