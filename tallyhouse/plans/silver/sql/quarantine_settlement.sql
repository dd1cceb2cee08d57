SELECT
    settlement_id, participant_id, participant_type, net_amount, status, batch_id, source_file, reason,
    'dataset=settlement source_file=' || source_file AS detail
FROM judged_settlement
WHERE reason IS NOT NULL
