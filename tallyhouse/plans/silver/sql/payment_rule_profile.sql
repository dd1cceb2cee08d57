SELECT
    batch_id, coalesce(array_to_string(rules, ','), '') AS reasons, len(rules)::INTEGER AS rule_count,
    count(*) AS row_count
FROM (
    SELECT
        batch_id,
        broken || if(pan_masked IS NULL, ['PAN_REQUIRED'], []) || if(merchant_id IS NULL, ['MERCHANT_REQUIRED'], [])
            AS rules
    FROM judged_payments
)
GROUP BY ALL
