WITH records AS (
    SELECT
        *,
        [interchange_fee, scheme_fee, acquirer_margin] AS charged,
        gross_amount::DECIMAL(24, 4) AS gross,
        [coalesce(discount_rate, 0.033), coalesce(interchange_rate, 0.02), coalesce(scheme_rate, 0.003)] AS rates
    FROM silver_clearing
    LEFT JOIN (SELECT merchant_id, mcc FROM merchants) USING (merchant_id)
    LEFT JOIN usable_rates USING (mcc)
    WHERE COLUMNS([
        'currency', 'transaction_type', 'gross_amount', 'interchange_fee', 'scheme_fee', 'acquirer_margin',
        'net_to_merchant']) IS NOT NULL
),
judged AS (
    SELECT
        clearing_record_id,
        unnest([
            CASE WHEN if(transaction_type = 'REFUND', gross >= 0, gross < 0) THEN 'GROSS_SIGN' END,
            CASE WHEN if(transaction_type = 'REFUND', list_max(charged) > 0, list_min(charged) < 0) THEN 'FEE_SIGN' END,
            CASE WHEN charged != [due[2], due[3], due[1] - due[2] - due[3]] THEN 'OFF_SCHEDULE' END
        ]) AS problem,
        merchant_id, currency,
        (list_sum(charged) - due[1]::DECIMAL(38, 4)) AS overcharge
    FROM (
        SELECT
            *,
            [if(currency = 'JPY', round(gross * rate, 0), round(gross * rate, 2))::DECIMAL(24, 4) FOR rate IN rates]
                AS due
        FROM records
    )
)
SELECT * FROM judged WHERE problem IS NOT NULL
