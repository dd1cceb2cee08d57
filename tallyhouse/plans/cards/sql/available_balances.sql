SELECT
    account_id, account.currency, balance,
    count(*) FILTER (hold.currency = account.currency) AS hold_count,
    sum(if(hold.currency = account.currency, authorized_amount, 0)) AS held_amount,
    count(*) FILTER (hold.currency != account.currency) AS foreign_holds,
    balance - held_amount AS available,
    account.status = 'ACTIVE' AS usable
FROM accounts AS account
LEFT JOIN cards USING (account_id)
LEFT JOIN payment_rebuild AS hold
    ON hold.card_id = cards.card_id AND hold.status = 'AUTHORIZED'
    AND hold.created_at BETWEEN TIMESTAMP '2026-04-24' AND TIMESTAMP '2026-05-01'
GROUP BY account_id, account.currency, balance, account.status
