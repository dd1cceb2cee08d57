SELECT
    entry_id, journal_id, direction, amount, currency, batch_id, source_file, reason,
    'dataset=ledger_entries source_file=' || source_file AS detail
FROM judged_ledger_entries
WHERE reason IS NOT NULL
