SELECT
    dataset,
    (SELECT count(*) FROM bronze_rows WHERE dataset = layout.dataset) AS rows_in,
    (SELECT count(*) FROM silver_rows WHERE dataset = layout.dataset) AS rows_clean,
    (SELECT count(*) FROM quarantined_rows WHERE dataset = layout.dataset) AS rows_quarantined,
    (SELECT coalesce(sum(rows_unaccounted), 0)::BIGINT FROM gold_reconciliation WHERE dataset = layout.dataset)
        AS duplicates_removed,
    dataset != 'ledger_entries' OR NOT EXISTS (FROM unbalanced_journals) AS published
FROM contract_layouts AS layout
