SELECT * EXCLUDE (masked), masked[1] AS auth_code, masked[2] AS decline_reason
FROM (
    SELECT
        payment_id, acquirer_id AS audience, merchant_id, business_date, amount, currency, payment.status,
        coalesce(pan_masked, '***REDACTED***') AS pan_masked,
        [
            if(original = '', '', array_to_string([
                if(regexp_full_match(run, '[0-9]{13,19}'), run[:6] || repeat('*', length(run) - 10) || run[-4:], run)
                FOR run IN regexp_extract_all(original, '[0-9]+|[^0-9]+')], ''))
            FOR original IN [auth_code, decline_reason]
        ] AS masked
    FROM silver_payments AS payment
    JOIN merchants USING (merchant_id)
    WHERE acquirer_id IS NOT NULL
)
