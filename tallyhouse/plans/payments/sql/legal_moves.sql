-- The moves of the payment state machine. A payment starts from null.
SELECT from_status, unnest(targets) AS to_status
FROM (VALUES
    (NULL, ['RECEIVED']),
    ('RECEIVED', ['VALIDATED', 'FAILED']),
    ('VALIDATED', ['RISK_CHECK', 'DECLINED', 'FAILED']),
    ('RISK_CHECK', ['AUTHORIZED', 'DECLINED', 'FAILED']),
    ('AUTHORIZED', ['CAPTURED', 'REVERSED', 'EXPIRED', 'FAILED']),
    ('CAPTURED', ['CLEARED', 'REVERSED', 'FAILED']),
    ('CLEARED', ['SETTLED', 'FAILED']),
    ('SETTLED', ['REFUNDED'])
) AS moves (from_status, targets)
