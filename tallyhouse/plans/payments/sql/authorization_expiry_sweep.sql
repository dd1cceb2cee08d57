SELECT
    payment_id,
    if(travel, 30, 7) AS validity_days,
    authorized_at + to_days(validity_days) AS expires_at,
    if(expires_at < TIMESTAMP '2026-04-23', 'EXPIRED', 'AUTHORIZED') AS new_status,
    if(new_status = 'EXPIRED', coalesce(authorized_amount, 0), 0) AS released_amount,
    currency
FROM silver_payments
LEFT JOIN merchant_categories USING (mcc)
WHERE status = 'AUTHORIZED'
