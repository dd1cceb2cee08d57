-- Every raw settlement line with the first rule that it breaks.
SELECT
    *,
    CASE
        WHEN rescued_data IS NOT NULL OR settlement_id IS NULL THEN 'MALFORMED_ROW'
        WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
        WHEN net_amount IS NOT NULL AND as_money(net_amount) IS NULL THEN 'MALFORMED_AMOUNT'
        WHEN participant_type NOT IN ('ACQUIRER', 'ISSUER', 'NETWORK') THEN 'UNKNOWN_PARTICIPANT_TYPE'
        WHEN status NOT IN ('PENDING', 'APPROVED', 'EXECUTED', 'FAILED') THEN 'UNKNOWN_STATUS'
        WHEN net_amount IS NOT NULL AND (
            list_bool_or([side IS NOT NULL AND as_money(side) IS NULL FOR side IN [gross_debits, gross_credits]])
            OR as_money(gross_debits) - as_money(gross_credits) != as_money(net_amount))
            THEN 'NET_DOES_NOT_RECONCILE'
        WHEN status = 'EXECUTED' AND coalesce(executed_at, '') = '' THEN 'EXECUTED_WITHOUT_TIMESTAMP'
    END AS reason
FROM raw_settlement
