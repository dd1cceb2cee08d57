SELECT
    payment_id, transaction_type, business_date, cleared_at, currency,
    gross_amount, interchange_fee, scheme_fee, acquirer_margin, net_to_merchant
FROM payment_splits
WHERE status IN ('CAPTURED', 'CLEARED', 'SETTLED') AND captured_amount IS NOT NULL AND captured_at IS NOT NULL
