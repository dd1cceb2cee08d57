SELECT
    customer_id,
    min(lower(email)) AS email,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT account_id) FILTER (accounts.status = 'ACTIVE') AS active_accounts,
    count(DISTINCT card_id) AS card_count,
    count(DISTINCT card_id) FILTER (cards.status = 'ACTIVE') AS active_cards,
    count(operation_id) AS approved_count,
    coalesce(sum(amount) FILTER (approval.currency = 'JPY'), 0) AS approved_jpy,
    max(occurred_at) AS last_approved_at
FROM accounts
LEFT JOIN cards USING (account_id)
LEFT JOIN (FROM distinct_operations WHERE operation_type = 'AUTHORIZE' AND approved) AS approval USING (card_id)
GROUP BY ALL
