SELECT operation_id, payment_id, card_id, occurred_at, approved, status AS card_status, valid_from AS status_since
FROM distinct_operations
JOIN card_status_history USING (card_id)
WHERE operation_type = 'AUTHORIZE' AND status != 'ACTIVE'
    AND occurred_at >= valid_from AND occurred_at < coalesce(valid_to, 'infinity')
