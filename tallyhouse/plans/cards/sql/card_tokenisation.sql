WITH calls AS (
    SELECT
        request_id, received_at, document ->> 'accountId' AS account_id,
        CASE WHEN json_type(document, '$.accountId') = 'VARCHAR' AND json_type(document, '$.pan') = 'VARCHAR'
            AND regexp_full_match(document ->> 'pan', '[0-9]{14,19}')
            AND (document ->> 'cardScheme') IN ('VISA', 'MASTERCARD', 'JCB', 'AMEX')
            AND regexp_full_match((document -> 'expiryMonth')::VARCHAR, '[1-9]|1[012]')
            AND regexp_full_match((document -> 'expiryYear')::VARCHAR, '20[0-9][0-9]')
            THEN document ->> 'pan' END AS pan,
        rpad(hex('example-token-key'), 128, '0').unhex()::BIT AS key_block
    FROM request_documents
    WHERE endpoint = 'POST /cards'
),
tokenised AS (
    SELECT
        *,
        account_id IN (SELECT account_id FROM accounts) AS has_account,
        'tok_' || left(sha256(
            xor(key_block, unhex(repeat('5c', 64))::BIT)::BLOB
            || unhex(sha256(xor(key_block, unhex(repeat('36', 64))::BIT)::BLOB || encode(pan)))), 40) AS card_token
    FROM calls
)
SELECT
    request_id,
    CASE
        WHEN pan IS NULL THEN 'VALIDATION_FAILED'
        WHEN NOT has_account THEN 'ENTITY_NOT_FOUND'
        WHEN card_token IN (SELECT card_token FROM cards)
            OR row_number() OVER (PARTITION BY pan, has_account ORDER BY received_at, request_id) > 1
            THEN 'ALREADY_REGISTERED'
        ELSE 'ISSUED'
    END AS verdict,
    card_token,
    left(pan, 6) || repeat('*', length(pan) - 10) || right(pan, 4) AS pan_masked
FROM tokenised
