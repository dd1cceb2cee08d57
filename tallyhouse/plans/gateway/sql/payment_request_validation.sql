WITH calls AS (
    SELECT
        request_id,
        document ->> 'cardId' AS card, document ->> 'merchantId' AS merchant, document ->> 'terminalId' AS terminal,
        document ->> 'currency' AS currency,
        CASE WHEN json_type(document, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(document ->> 'amount' AS DECIMAL(38, 20)) END AS amount,
        '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}' AS uuid
    FROM request_documents
    WHERE endpoint = 'POST /payments'
),
judged AS (
    SELECT
        *,
        CASE
            WHEN (regexp_full_match(card, uuid) AND regexp_full_match(merchant, uuid)
                AND (terminal IS NULL OR regexp_full_match(terminal, uuid))
                AND amount > 0 AND amount < 100000000000000
                AND regexp_full_match(currency, '[A-Z]{3}')) IS NOT TRUE THEN 'VALIDATION_FAILED'
            WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNSUPPORTED_CURRENCY'
            WHEN amount % if(currency = 'JPY', 1, 0.01) != 0 THEN 'INVALID_MINOR_UNITS'
            ELSE 'VALID'
        END AS verdict,
        CASE WHEN verdict = 'VALID'
            THEN if(currency = 'JPY', amount::DECIMAL(38, 0)::VARCHAR, amount::DECIMAL(38, 2)::VARCHAR) END AS plain
    FROM calls
)
SELECT
    request_id, verdict, plain || ' ' || currency AS amount_text,
    sha256(
        '{"cardId":"' || lower(card) || '","merchantId":"' || lower(merchant) || '","terminalId":'
        || coalesce('"' || lower(terminal) || '"', 'null')
        || ',"amount":' || plain || ',"currency":"' || currency || '"}'
    ) AS request_hash
FROM judged
