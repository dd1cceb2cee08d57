SELECT *
FROM (
    SELECT 'PAYMENT_IN_BATCH' AS rule_name, batch_id AS key_1, payment_id AS key_2, count(*) AS occurrences
    FROM raw_payments GROUP BY ALL
    UNION ALL SELECT 'SETTLEMENT_LINE', participant_id, business_date, count(*) FROM raw_settlement GROUP BY ALL
    UNION ALL SELECT 'TERMINAL_REF', merchant_id, terminal_ref, count(*) FROM listed_terminals GROUP BY ALL
    UNION ALL SELECT 'CARD_TOKEN', card_token, '', count(*) FROM cards GROUP BY ALL
    UNION ALL SELECT 'CUSTOMER_EMAIL', lower(email), '', count(DISTINCT customer_id) FROM accounts GROUP BY ALL
    UNION ALL
    SELECT 'ONE_OPERATION', payment_id, operation_type, count(DISTINCT operation_id)
    FROM payment_operations WHERE operation_type IN ('AUTHORIZE', 'CAPTURE', 'REVERSE') GROUP BY ALL
)
WHERE occurrences > 1 AND key_1 IS NOT NULL AND key_2 IS NOT NULL
