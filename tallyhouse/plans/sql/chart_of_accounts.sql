SELECT *
FROM (VALUES
    ('DUE_FROM_ISSUER', 'ASSET'),
    ('SETTLEMENT_CLEARING', 'ASSET'),
    ('DUE_TO_ACQUIRER', 'LIABILITY'),
    ('INTERCHANGE_PAYABLE', 'LIABILITY'),
    ('SCHEME_FEE_REVENUE', 'REVENUE')
) AS chart (account_code, chart_type)
