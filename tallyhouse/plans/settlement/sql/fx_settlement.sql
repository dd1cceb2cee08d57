WITH quotes AS (
    SELECT currency, rate_date, min(yen_per_unit) AS yen_per_unit
    FROM fx_rates
    WHERE yen_per_unit > 0
    GROUP BY currency, rate_date, published_at
    HAVING count(DISTINCT yen_per_unit) = 1
    QUALIFY published_at = max(published_at) OVER (PARTITION BY currency, rate_date)
),
converted AS (
    SELECT
        record.*, rate_date, yen_per_unit,
        [
            TRY_CAST(round(amount::DECIMAL(26, 4) * yen_per_unit) AS DECIMAL(18, 4))
            FOR amount IN [gross_amount, interchange_fee, scheme_fee, acquirer_margin]
        ] AS yen
    FROM silver_clearing AS record
    ASOF JOIN quotes ON quotes.currency = record.currency AND rate_date <= business_date
    WHERE record.currency != 'JPY' AND business_date - rate_date < 7
)
SELECT
    clearing_record_id, business_date, currency AS original_currency, gross_amount AS original_gross, rate_date,
    yen_per_unit, yen[1] AS gross_amount, yen[2] AS interchange_fee, yen[3] AS scheme_fee, yen[4] AS acquirer_margin,
    TRY_CAST(yen[1]::DECIMAL(24, 4) - yen[2] - yen[3] - yen[4] AS DECIMAL(18, 4)) AS net_to_merchant
FROM converted
WHERE list_count(yen) = 4
