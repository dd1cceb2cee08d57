WITH entries AS (
    SELECT
        entry_id,
        list(DISTINCT [
            journal_id, correlation_id, payment_id, account_code, account_type, direction, amount, currency,
            journal_type, posted_at, business_date]) AS contents,
        count(*) AS copies,
        list(source_file ORDER BY ingested_at, source_file) AS files
    FROM raw_ledger_entries
    WHERE entry_id IS NOT NULL AND rescued_data IS NULL
    GROUP BY ALL
)
SELECT
    entry_id, len(contents) AS variants, copies,
    array_to_string([
        name FOR name, place IN [
            'journal_id', 'correlation_id', 'payment_id', 'account_code', 'account_type', 'direction', 'amount',
            'currency', 'journal_type', 'posted_at', 'business_date']
        IF list_bool_or([content[place] IS DISTINCT FROM contents[1][place] FOR content IN contents])
    ], ',') AS changed_columns,
    files[1] AS first_file, files[-1] AS last_file
FROM entries
WHERE len(contents) > 1
