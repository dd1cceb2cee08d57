-- Every raw payment with the list of the rules that it breaks, and the first of them.
SELECT
    *,
    [rule FOR rule IN [
        CASE WHEN rescued_data IS NOT NULL OR payment_id IS NULL THEN 'MALFORMED_ROW' END,
        CASE WHEN amount IS NULL OR currency IS NULL OR status IS NULL THEN 'MISSING_REQUIRED_FIELD' END,
        CASE WHEN NOT regexp_full_match(pan_masked, '[0-9]{6}[*]{4,9}[0-9]{4}') THEN 'UNMASKED_PAN' END,
        CASE WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY' END,
        CASE WHEN amount IS NOT NULL AND as_money(amount) IS NULL THEN 'MALFORMED_AMOUNT' END,
        CASE WHEN as_money(amount) < 0 THEN 'NEGATIVE_AMOUNT' END,
        CASE WHEN currency = 'JPY' AND as_money(amount) IS NOT NULL AND rtrim(split_part(amount, '.', 2), '0') != ''
            THEN 'INVALID_MINOR_UNITS' END,
        CASE WHEN status NOT IN (
            'RECEIVED', 'VALIDATED', 'RISK_CHECK', 'AUTHORIZED', 'CAPTURED', 'CLEARED', 'SETTLED', 'DECLINED',
            'REVERSED', 'EXPIRED', 'REFUNDED', 'FAILED') THEN 'UNKNOWN_STATUS' END,
        CASE WHEN status = 'DECLINED' AND coalesce(decline_reason, '') = '' THEN 'MISSING_DECLINE_REASON' END,
        CASE WHEN as_money(authorized_amount) > as_money(amount) THEN 'AUTHORIZED_EXCEEDS_REQUESTED' END,
        CASE WHEN as_money(captured_amount) > as_money(authorized_amount) THEN 'CAPTURED_EXCEEDS_AUTHORIZED' END,
        CASE WHEN as_money(refunded_amount) > as_money(captured_amount) THEN 'REFUNDED_EXCEEDS_CAPTURED' END,
        CASE WHEN created_at IS NOT NULL AND as_time(created_at) IS NULL THEN 'MALFORMED_TIMESTAMP' END,
        CASE WHEN business_date IS NOT NULL AND as_date(business_date) IS NULL THEN 'MALFORMED_BUSINESS_DATE' END
    ] IF rule IS NOT NULL] AS broken,
    broken[1] AS reason
FROM raw_payments
