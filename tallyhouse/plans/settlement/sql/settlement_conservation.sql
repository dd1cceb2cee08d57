SELECT
    business_date, currency,
    count(*) AS line_count,
    count(*) FILTER (participant_type = 'NETWORK') AS network_lines,
    sum(greatest(net_amount, 0)) AS paid,
    sum(greatest(-net_amount, 0)) AS received,
    paid - received AS net_total,
    net_total = 0 AS conserved
FROM silver_settlement
GROUP BY ALL
