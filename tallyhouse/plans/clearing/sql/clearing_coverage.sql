SELECT
    payment_id,
    CASE WHEN records IS NULL THEN 'NOT_IN_CLEARING' WHEN status IS NULL THEN 'NO_PAYMENT'
        ELSE 'PAYMENT_NOT_CLEARED' END
        AS problem,
    status,
    coalesce(records, 0) AS clearing_records
FROM silver_payments
FULL JOIN (SELECT payment_id, count(*) AS records FROM silver_clearing GROUP BY ALL) USING (payment_id)
WHERE payment_id IS NOT NULL AND coalesce(status IN ('CLEARED', 'SETTLED'), false) != (records IS NOT NULL)
