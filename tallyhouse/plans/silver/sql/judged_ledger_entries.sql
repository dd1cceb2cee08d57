-- Every raw ledger entry with the first rule that it breaks.
SELECT
    *,
    CASE
        WHEN rescued_data IS NOT NULL OR entry_id IS NULL THEN 'MALFORMED_ROW'
        WHEN journal_id IS NULL OR amount IS NULL OR direction IS NULL THEN 'MISSING_REQUIRED_FIELD'
        WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
        WHEN as_money(amount) IS NULL THEN 'MALFORMED_AMOUNT'
        WHEN as_money(amount) < 0 THEN 'NEGATIVE_AMOUNT'
        WHEN currency = 'JPY' AND rtrim(split_part(amount, '.', 2), '0') != '' THEN 'INVALID_MINOR_UNITS'
        WHEN direction NOT IN ('DEBIT', 'CREDIT') THEN 'UNKNOWN_DIRECTION'
    END AS reason
FROM raw_ledger_entries
