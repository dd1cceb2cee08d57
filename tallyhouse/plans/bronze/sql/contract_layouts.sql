-- Each dataset's columns in file order, and the one that holds its main amount.
SELECT *
FROM (VALUES
    ('payments', 'amount', [
        'payment_id', 'correlation_id', 'merchant_id', 'terminal_id', 'card_token', 'pan_masked', 'card_scheme',
        'amount', 'currency', 'authorized_amount', 'captured_amount', 'refunded_amount', 'status', 'mcc', 'auth_code',
        'risk_decision', 'risk_score', 'decline_reason', 'created_at', 'authorized_at', 'captured_at',
        'business_date', 'batch_id', 'schema_version']),
    ('ledger_entries', 'amount', [
        'entry_id', 'journal_id', 'correlation_id', 'payment_id', 'account_code', 'account_type', 'direction',
        'amount', 'currency', 'journal_type', 'posted_at', 'business_date', 'batch_id', 'schema_version']),
    ('clearing', 'gross_amount', [
        'clearing_record_id', 'batch_id', 'correlation_id', 'payment_id', 'acquirer_id', 'issuer_id', 'merchant_id',
        'gross_amount', 'interchange_fee', 'scheme_fee', 'acquirer_margin', 'net_to_merchant', 'currency',
        'transaction_type', 'business_date', 'cleared_at', 'schema_version']),
    ('settlement', 'net_amount', [
        'settlement_id', 'batch_id', 'participant_id', 'participant_type', 'business_date', 'gross_debits',
        'gross_credits', 'net_amount', 'currency', 'transaction_count', 'status', 'executed_at', 'schema_version'])
) AS layouts (dataset, main_amount, agreed)
