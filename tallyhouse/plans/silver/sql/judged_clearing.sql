-- Every raw clearing record with the first rule that it breaks.
SELECT
    *,
    CASE
        WHEN rescued_data IS NOT NULL OR clearing_record_id IS NULL THEN 'MALFORMED_ROW'
        WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
        WHEN gross_amount IS NOT NULL AND as_money(gross_amount) IS NULL THEN 'MALFORMED_AMOUNT'
        WHEN transaction_type NOT IN ('PURCHASE', 'REFUND') THEN 'UNKNOWN_TRANSACTION_TYPE'
        WHEN gross_amount IS NULL THEN NULL
        WHEN list_bool_or([
                part IS NOT NULL AND as_money(part) IS NULL
                FOR part IN [interchange_fee, scheme_fee, acquirer_margin, net_to_merchant]])
            OR as_money(interchange_fee) + as_money(scheme_fee) + as_money(acquirer_margin)
                + as_money(net_to_merchant) != as_money(gross_amount)
            THEN 'FEE_RECONCILIATION_FAILED'
    END AS reason
FROM raw_clearing
