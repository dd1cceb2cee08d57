SELECT
    payment_id,
    ('0x' || digits[13])::INTEGER AS id_version,
    ('0x' || digits[17])::INTEGER // 4 AS id_variant,
    CASE WHEN id_version = 7 AND year(embedded) <= 9999 THEN embedded END AS id_time,
    epoch_ms(created_at) - epoch_ms(id_time) AS skew_ms
FROM (
    SELECT
        payment_id, created_at,
        CASE WHEN regexp_full_match(payment_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
            THEN replace(payment_id, '-', '') END AS digits,
        epoch_ms(('0x' || digits[:12])::BIGINT) AS embedded
    FROM silver_payments
)
