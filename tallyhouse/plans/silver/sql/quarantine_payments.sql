SELECT
    masked[1] AS payment_id,
    if(regexp_full_match(pan_masked, '[0-9]{6}[*]{4,9}[0-9]{4}'), pan_masked, '***REDACTED***') AS pan_masked,
    masked[2] AS amount, masked[3] AS currency, masked[4] AS status, masked[5] AS batch_id, masked[6] AS source_file,
    reason, 'dataset=payments source_file=' || masked[6] AS detail
FROM (
    SELECT
        pan_masked, reason,
        [
            if(original = '', '', array_to_string([
                if(regexp_full_match(run, '[0-9]{13,19}'), run[:6] || repeat('*', length(run) - 10) || run[-4:], run)
                FOR run IN regexp_extract_all(original, '\w+|\W+')], ''))
            FOR original IN [payment_id, amount, currency, status, batch_id, source_file]
        ] AS masked
    FROM judged_payments
    WHERE reason IS NOT NULL
)
