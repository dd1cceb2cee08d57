SELECT
    (occurred_at + INTERVAL 11 HOUR)::DATE AS business_date,
    entity_type,
    count(*) AS event_count,
    count(DISTINCT entity_id) AS entity_count,
    count(*) FILTER (actor_type NOT IN ('CUSTOMER', 'MERCHANT', 'OPERATOR', 'SYSTEM')) AS unknown_actor,
    count(*) FILTER (actor_type = 'SYSTEM' AND reason IS NULL) AS system_without_reason,
    count(*) FILTER ((published_at + INTERVAL 11 HOUR)::DATE > (occurred_at + INTERVAL 11 HOUR)::DATE) AS late_events,
    (business_date + INTERVAL 10 YEAR)::DATE AS retain_until
FROM distinct_events
GROUP BY business_date, entity_type
