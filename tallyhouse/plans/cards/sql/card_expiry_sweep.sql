SELECT
    card_id,
    CASE WHEN expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 2000 AND 2099
        THEN last_day(make_date(expiry_year, expiry_month, 1)) END AS last_valid_day,
    status AS old_status,
    if(status IN ('ACTIVE', 'BLOCKED') AND last_valid_day < DATE '2026-04-30', 'EXPIRED', status) AS new_status,
    new_status != status AS changed,
    new_status = 'ACTIVE' AND last_valid_day IS NOT NULL AS usable
FROM cards
