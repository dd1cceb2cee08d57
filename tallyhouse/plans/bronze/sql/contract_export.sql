WITH payments AS (
    SELECT
        *,
        'B' || strftime(business_date, '%Y%m%d') || '001' AS batch,
        [
            if(currency = 'JPY', money::DECIMAL(38, 0)::VARCHAR, money::DECIMAL(38, 2)::VARCHAR)
            FOR money IN [amount, authorized_amount, captured_amount, refunded_amount]
        ] AS amounts,
        [strftime(moment, '%Y-%m-%dT%H:%M:%SZ') FOR moment IN [created_at, authorized_at, captured_at]] AS times
    FROM silver_payments
    WHERE business_date IS NOT NULL
)
SELECT
    payment_id,
    'payments_' || business_date || '_' || batch || '_v1.csv' AS file_name,
    array_to_string([
        if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
        FOR field IN [
            payment_id, correlation_id, merchant_id, terminal_id, card_token, pan_masked, card_scheme, amounts[1],
            currency, amounts[2], amounts[3], amounts[4], status, mcc, auth_code, risk_decision, risk_score::VARCHAR,
            decline_reason, times[1], times[2], times[3], business_date::VARCHAR, batch, '1']
    ], ',') AS csv_record
FROM payments
