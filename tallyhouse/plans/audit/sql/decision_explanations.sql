WITH decisions AS (
    SELECT
        (occurred_at + INTERVAL 11 HOUR)::DATE AS business_date,
        action,
        if(json_type(document, '$.issuer.responseCode') = 'VARCHAR', document ->> '$.issuer.responseCode', NULL)
            AS response_code,
        if(json_type(document, '$.risk.score') LIKE '%BIGINT', TRY_CAST(document ->> '$.risk.score' AS BIGINT), NULL)
            AS score,
        list_distinct([
            json_extract_string(rule, '$') FOR rule IN json_extract(document, '$.risk.rules[*]')
            IF json_type(rule) = 'VARCHAR']) AS rules
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS document FROM distinct_events)
    WHERE entity_type = 'PAYMENT' AND action IN ('AUTHORIZED', 'DECLINED')
)
SELECT business_date, action, response_code, rule_id, count(*) AS event_count, avg(score) AS mean_score
FROM (SELECT *, unnest(if(len(rules) > 0, rules, [NULL])) AS rule_id FROM decisions)
GROUP BY ALL
