WITH entries AS (
    SELECT account_code, currency, business_date, direction, amount, false AS posted FROM silver_ledger_entries
    UNION ALL
    SELECT account_code, currency, business_date, direction, amount, true FROM journal_posting
    UNION ALL
    SELECT
        unnest(['SETTLEMENT_CLEARING', if(participant_type = 'ISSUER', 'DUE_FROM_ISSUER', 'DUE_TO_ACQUIRER')]),
        'JPY', business_date, unnest(if(net_amount > 0, ['DEBIT', 'CREDIT'], ['CREDIT', 'DEBIT'])),
        abs(net_amount), true
    FROM settlement_execution
    WHERE status = 'EXECUTED' AND participant_type != 'NETWORK' AND net_amount != 0
)
SELECT
    account_code, currency, business_date, count(*) AS entry_count, count(*) FILTER (posted) AS posted_count,
    sum(if(posted AND direction = 'DEBIT', amount, 0)) AS posted_debits,
    sum(if(posted AND direction = 'CREDIT', amount, 0)) AS posted_credits,
    sum(sum(if((direction = 'CREDIT') = coalesce(chart_type IN ('LIABILITY', 'REVENUE'), false), amount, -amount)))
        OVER (PARTITION BY account_code, currency ORDER BY business_date NULLS FIRST) AS closing_balance
FROM entries
LEFT JOIN chart_of_accounts USING (account_code)
GROUP BY account_code, currency, business_date
