WITH checks AS (
    SELECT 'CARD' AS entity, card_id AS entity_id, MAP {
        'status': status IN ('ACTIVE', 'BLOCKED', 'EXPIRED', 'CANCELLED'),
        'card_scheme': card_scheme IN ('VISA', 'MASTERCARD', 'JCB', 'AMEX'),
        'pan_masked': regexp_full_match(pan_masked, '[0-9]{6}[*]{4,9}[0-9]{4}'),
        'expiry_month': expiry_month BETWEEN 1 AND 12,
        'expiry_year': expiry_year BETWEEN 2000 AND 2099} AS passes
    FROM cards
    UNION ALL
    SELECT 'ACCOUNT', account_id, MAP {
        'status': status IN ('ACTIVE', 'FROZEN', 'CLOSED'),
        'account_type': account_type IN ('CURRENT', 'SAVINGS', 'CREDIT'),
        'currency': regexp_full_match(currency, '[A-Z]{3}'),
        'balance': balance % if(currency = 'JPY', 1, 0.01) = 0,
        'email': regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+[.][^@[:space:]]+')}
    FROM accounts
    UNION ALL
    SELECT 'MERCHANT', merchant_id, MAP {
        'status': status IN ('ACTIVE', 'SUSPENDED', 'TERMINATED'),
        'mcc': regexp_full_match(mcc, '[0-9]{4}'),
        'country': regexp_full_match(country, '[A-Z]{2}'),
        'settlement_currency': regexp_full_match(settlement_currency, '[A-Z]{3}')}
    FROM merchants
    UNION ALL
    SELECT 'TERMINAL', terminal_id, MAP {'status': status IN ('ACTIVE', 'INACTIVE')}
    FROM listed_terminals
    WHERE terminal_id IS NOT NULL
    UNION ALL
    SELECT 'CATEGORY', mcc, MAP {
        'merchant_discount_rate':
            merchant_discount_rate BETWEEN 0 AND 1 AND merchant_discount_rate >= interchange_rate + scheme_fee_rate,
        'interchange_rate': interchange_rate BETWEEN 0 AND 1,
        'scheme_fee_rate': scheme_fee_rate BETWEEN 0 AND 1}
    FROM merchant_categories
)
SELECT DISTINCT entity, entity_id, result.key AS column_name
FROM (SELECT *, unnest(map_entries(passes)) AS result FROM checks)
WHERE NOT result.value
