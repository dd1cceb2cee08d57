SELECT
    fields[1] AS payment_id, fields[2] AS correlation_id, fields[3] AS merchant_id, fields[4] AS terminal_id,
    fields[5] AS card_token, fields[6] AS pan_masked, fields[7] AS card_scheme, fields[8] AS amount,
    fields[9] AS currency, fields[10] AS authorized_amount, fields[11] AS captured_amount,
    fields[12] AS refunded_amount, fields[13] AS status, fields[14] AS mcc, fields[15] AS auth_code,
    fields[16] AS risk_decision, fields[17] AS risk_score, fields[18] AS decline_reason, fields[19] AS created_at,
    fields[20] AS authorized_at, fields[21] AS captured_at, fields[22] AS business_date, fields[23] AS batch_id,
    fields[24] AS schema_version, rescued, source_file
FROM ingested_records
WHERE dataset = 'payments'
