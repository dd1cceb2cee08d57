SELECT journal_id, violation, count(*) AS offending_entries, journal_entries
FROM (
    SELECT
        journal_id, journal_entries,
        unnest([
            CASE WHEN journal_entries = 1 THEN 'SINGLE_POSTING' END,
            CASE WHEN amount = 0 THEN 'ZERO_AMOUNT' END,
            CASE WHEN chart_type IS NULL THEN 'UNKNOWN_ACCOUNT'
                WHEN account_type IS DISTINCT FROM chart_type THEN 'WRONG_ACCOUNT_TYPE' END,
            CASE WHEN coalesce(journal_type, '')
                NOT IN ('CAPTURE', 'CLEARING', 'SETTLEMENT', 'REFUND', 'REVERSAL', 'FEE')
                THEN 'UNKNOWN_JOURNAL_TYPE' END,
            CASE WHEN currency IS NULL THEN 'MISSING_CURRENCY' END
        ]) AS violation
    FROM (SELECT *, count(*) OVER (PARTITION BY journal_id) AS journal_entries FROM silver_ledger_entries)
    LEFT JOIN chart_of_accounts USING (account_code)
)
WHERE violation IS NOT NULL
GROUP BY ALL
