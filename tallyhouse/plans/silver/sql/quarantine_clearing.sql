SELECT
    clearing_record_id, payment_id, gross_amount, currency, transaction_type, batch_id, source_file, reason,
    'dataset=clearing source_file=' || source_file AS detail
FROM judged_clearing
WHERE reason IS NOT NULL
