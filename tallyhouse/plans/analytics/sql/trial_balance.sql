SELECT
    *, sum(movement) OVER (PARTITION BY account_code, currency ORDER BY business_date NULLS FIRST) AS closing_balance
FROM (
    SELECT
        account_code, currency, business_date, chart_type AS account_type,
        count(*) AS entry_count,
        sum(if(direction = 'DEBIT', amount, 0)) AS debits,
        sum(if(direction = 'CREDIT', amount, 0)) AS credits,
        if(chart_type IN ('LIABILITY', 'REVENUE'), credits - debits, debits - credits) AS movement
    FROM silver_ledger_entries
    LEFT JOIN chart_of_accounts USING (account_code)
    GROUP BY account_code, currency, business_date, chart_type
)
