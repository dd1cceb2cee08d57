SELECT
    *,
    CASE
        WHEN decision LIKE '%NOT_FOUND' THEN 'ENTITY_NOT_FOUND'
        WHEN decision LIKE 'CARD%' THEN 'CARD_NOT_USABLE'
        WHEN decision != 'USABLE' THEN 'BUSINESS_RULE_VIOLATION'
    END AS error_code
FROM (
    SELECT
        operation_id, payment_id,
        (occurred_at + INTERVAL 11 HOUR)::DATE AS business_date,
        CASE
            WHEN cards.status IS NULL THEN 'CARD_NOT_FOUND'
            WHEN merchants.status IS NULL THEN 'MERCHANT_NOT_FOUND'
            WHEN terminal_id IS NOT NULL AND NOT EXISTS (FROM listed_terminals WHERE terminal_id = request.terminal_id)
                THEN 'TERMINAL_NOT_FOUND'
            WHEN cards.status != 'ACTIVE' THEN 'CARD_NOT_ACTIVE'
            WHEN [year(business_date), month(business_date)] > [expiry_year, expiry_month] THEN 'CARD_EXPIRED'
            WHEN merchants.status != 'ACTIVE' THEN 'MERCHANT_NOT_ACTIVE'
            ELSE 'USABLE'
        END AS decision
    FROM distinct_operations AS request
    LEFT JOIN cards USING (card_id)
    LEFT JOIN merchants USING (merchant_id)
    WHERE operation_type = 'AUTHORIZE'
)
