SELECT
    business_date, currency,
    count(*) AS payment_count,
    count(*) FILTER (leak != 0) AS leaking_count,
    sum(parts[1])::DECIMAL(38, 4) AS discount_total,
    sum(greatest(leak, 0))::DECIMAL(38, 4) AS money_created,
    sum(greatest(-leak, 0))::DECIMAL(38, 4) AS money_lost,
    money_created - money_lost AS net_leak
FROM (
    SELECT
        business_date, currency,
        [
            if(currency = 'JPY', round(gross * rate, 0), round(gross * rate, 2))
            FOR rate IN [0.033, 0.02, 0.003, 0.01]
        ] AS parts,
        parts[2] + parts[3] + parts[4] - parts[1] AS leak
    FROM (SELECT *, captured_amount::DECIMAL(24, 4) AS gross FROM silver_payments)
    WHERE gross > 0
)
GROUP BY ALL
