WITH judged AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(legal_name, '[ \t-\r]*') OR length(legal_name) > 200
                OR NOT regexp_full_match(mcc, '[0-9]{4}') OR NOT regexp_full_match(country, '[A-Za-z]{2}')
                OR NOT regexp_full_match(settlement_currency, '[A-Z]{3}') THEN 'VALIDATION_FAILED'
            WHEN settlement_currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNSUPPORTED_CURRENCY'
            ELSE 'REGISTERED'
        END AS verdict
    FROM merchants
)
SELECT * REPLACE (if(verdict = 'REGISTERED', upper(country), NULL) AS country)
FROM (
    SELECT merchant_id, 0 AS terminal_no, NULL AS terminal_ref, verdict, country FROM judged
    UNION ALL
    SELECT
        merchant_id, place::INTEGER, terminals[place].terminal_ref AS ref,
        CASE
            WHEN ref IS NULL OR regexp_full_match(ref, '[ \t-\r]*') OR length(ref) > 50 THEN 'VALIDATION_FAILED'
            WHEN verdict != 'REGISTERED' THEN 'ENTITY_NOT_FOUND'
            WHEN list_position([other.terminal_ref FOR other IN terminals], ref) < place THEN 'BUSINESS_RULE_VIOLATION'
            ELSE 'REGISTERED'
        END,
        country
    FROM (SELECT *, generate_subscripts(terminals, 1) AS place FROM judged)
)
