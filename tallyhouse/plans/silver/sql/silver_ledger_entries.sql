WITH entries AS (
    SELECT * EXCLUDE (rescued_data, reason) REPLACE (
        as_money(amount) AS amount, as_time(posted_at) AS posted_at,
        as_date(business_date) AS business_date, as_integer(schema_version) AS schema_version)
    FROM (
        SELECT DISTINCT ON (entry_id) *
        FROM judged_ledger_entries
        WHERE reason IS NULL
        ORDER BY ingested_at DESC, source_file, COLUMNS(*) NULLS FIRST
    )
)
SELECT *, sum(if(direction = 'DEBIT', amount, -amount)) OVER (PARTITION BY journal_id, currency) = 0 AS journal_balanced
FROM entries
