SELECT
    marts.mart,
    count(built.mart) AS row_count,
    coalesce(sum(amount), 0) AS control_total,
    count(DISTINCT batch_id) AS batch_count,
    marts.mart != 'ledger_balance' OR NOT EXISTS (FROM unbalanced_journals) AS published
FROM unnest(['merchant_revenue', 'settlement_positions', 'ledger_balance', 'reconciliation']) AS marts (mart)
LEFT JOIN mart_rows AS built ON built.mart = marts.mart
GROUP BY marts.mart
