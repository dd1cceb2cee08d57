WITH delivered AS (
    SELECT payment_id, count(*) AS records, sum(gross_amount) AS cleared_amount, any_value(purchase) AS record
    FROM silver_clearing AS purchase
    WHERE transaction_type = 'PURCHASE' AND payment_id IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        payment_id,
        CASE
            WHEN records IS NULL THEN if(status IN ('CLEARED', 'SETTLED', 'REFUNDED'), 'MISSING_RECORD', NULL)
            WHEN status IS NULL THEN 'MISSING_PAYMENT'
            WHEN records > 1 THEN 'DUPLICATE'
            WHEN status NOT IN ('CLEARED', 'SETTLED', 'REFUNDED') THEN 'STATUS_MISMATCH'
            WHEN (record.currency = due.currency) IS NOT TRUE THEN 'CURRENCY_MISMATCH'
            WHEN (record.gross_amount = captured_amount) IS NOT TRUE THEN 'AMOUNT_MISMATCH'
            WHEN (record.interchange_fee = due.interchange_fee AND record.scheme_fee = due.scheme_fee
                AND record.acquirer_margin = due.acquirer_margin) IS NOT TRUE THEN 'FEE_MISMATCH'
        END AS problem,
        coalesce(records, 0) AS record_count, captured_amount, cleared_amount
    FROM (FROM payment_splits WHERE transaction_type = 'PURCHASE') AS due
    FULL JOIN delivered USING (payment_id)
)
SELECT * FROM judged WHERE problem IS NOT NULL
