-- The positions of the complete yen records, apart for those that a statement has settled and the others.
SELECT
    settled, business_date, participant_type, participant_id,
    sum(greatest(leg, 0)) AS gross_debits,
    sum(greatest(-leg, 0)) AS gross_credits,
    sum(leg) AS net_amount,
    count(*) AS transaction_count
FROM (
    SELECT
        EXISTS (
            FROM raw_clearing AS delivered
            WHERE delivered.clearing_record_id = record.clearing_record_id
                AND delivered.batch_id IN (SELECT batch_id FROM raw_settlement)
        ) AS settled,
        business_date,
        unnest(['ISSUER', 'ACQUIRER', 'NETWORK']) AS participant_type,
        unnest([issuer_id, acquirer_id, 'NETWORK']) AS participant_id,
        unnest([gross_amount - interchange_fee, interchange_fee + scheme_fee - gross_amount, -scheme_fee]) AS leg
    FROM silver_clearing AS record
    WHERE currency = 'JPY' AND COLUMNS([
        'business_date', 'issuer_id', 'acquirer_id', 'gross_amount', 'interchange_fee', 'scheme_fee']) IS NOT NULL
)
GROUP BY ALL
