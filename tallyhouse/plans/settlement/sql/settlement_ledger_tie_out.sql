SELECT
    business_date, currency, participant_type,
    coalesce(sum(stated) FILTER (status = 'EXECUTED'), 0) AS statement_net,
    coalesce(sum(posted), 0) AS ledger_net,
    ledger_net - statement_net AS difference,
    coalesce(sum(stated), 0) - statement_net AS unexecuted_net,
    difference - unexecuted_net AS unexplained
FROM (
    SELECT business_date, currency, participant_type, status, net_amount AS stated, NULL AS posted
    FROM silver_settlement
    UNION ALL
    SELECT
        business_date, currency,
        CASE account_code
            WHEN 'DUE_FROM_ISSUER' THEN 'ISSUER'
            WHEN 'DUE_TO_ACQUIRER' THEN 'ACQUIRER'
            WHEN 'SETTLEMENT_CLEARING' THEN 'NETWORK'
        END,
        NULL, NULL, if(direction = 'CREDIT', amount, -amount)
    FROM silver_ledger_entries
    WHERE journal_type = 'SETTLEMENT'
)
GROUP BY ALL
