-- The differences of both kinds that one reconciliation finds.
SELECT 'CLEARING' AS kind, payment_id, problem FROM clearing_exceptions
UNION ALL BY NAME
SELECT 'SETTLEMENT' AS kind, business_date, participant_type, participant_id, problem FROM settlement_exceptions
