WITH settlements AS (
    SELECT
        as_date(business_date) AS business_date, participant_type, participant_id,
        count(DISTINCT settlement_id) AS times_settled
    FROM judged_settlement
    WHERE reason IS NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        business_date, participant_type, participant_id,
        CASE
            WHEN line.source_file IS NULL THEN 'MISSING_EXTERNAL'
            WHEN own.settled IS NULL THEN 'MISSING_INTERNAL'
            WHEN times_settled > 1 THEN 'DUPLICATE'
            WHEN currency IS DISTINCT FROM 'JPY' THEN 'CURRENCY_MISMATCH'
            WHEN line.net_amount IS DISTINCT FROM own.net_amount THEN 'AMOUNT_MISMATCH'
            WHEN line.transaction_count IS DISTINCT FROM own.transaction_count THEN 'COUNT_MISMATCH'
            WHEN status IS DISTINCT FROM 'EXECUTED' THEN 'STATUS_MISMATCH'
        END AS problem,
        own.net_amount AS internal_net,
        line.net_amount::DECIMAL(38, 4) AS external_net,
        coalesce(external_net, 0) - coalesce(internal_net, 0) AS difference
    FROM (FROM netted_positions WHERE settled) AS own
    FULL JOIN silver_settlement AS line USING (business_date, participant_type, participant_id)
    LEFT JOIN settlements USING (business_date, participant_type, participant_id)
)
SELECT * FROM judged WHERE problem IS NOT NULL AND participant_type IN ('ISSUER', 'ACQUIRER')
