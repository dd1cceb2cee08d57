SELECT
    clearing_record_id, business_date, currency, merchant_id, batch_id, payment_id, record.gross_amount, source_file,
    peak.gross_amount AS gold_gross, peak.transaction_count AS gold_count
FROM (
    SELECT DISTINCT ON (business_date, currency) *
    FROM gold_merchant_revenue
    WHERE COLUMNS(['merchant_id', 'business_date', 'currency', 'batch_id', 'gross_amount']) IS NOT NULL
    ORDER BY gross_amount DESC, merchant_id, batch_id
) AS peak
JOIN silver_clearing AS record USING (merchant_id, business_date, currency, batch_id)
