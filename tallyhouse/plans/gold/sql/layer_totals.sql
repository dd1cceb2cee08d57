WITH clearing AS (
    SELECT 'bronze' AS layer, currency, [
        as_money(part)
        FOR part IN [gross_amount, interchange_fee, scheme_fee, acquirer_margin, net_to_merchant]] AS parts
    FROM raw_clearing
    UNION ALL
    SELECT 'silver', currency, [gross_amount, interchange_fee, scheme_fee, acquirer_margin, net_to_merchant]
    FROM silver_clearing
    UNION ALL
    SELECT 'gold', currency, [gross_amount, interchange_fee, scheme_fee, acquirer_margin, net_to_merchant]
    FROM gold_merchant_revenue
),
ledger AS (
    SELECT 'bronze' AS layer, currency, direction, as_money(amount) AS amount FROM raw_ledger_entries
    UNION ALL SELECT 'silver', currency, direction, amount FROM silver_ledger_entries
    UNION ALL SELECT 'gold', currency, unnest(['DEBIT', 'CREDIT']), unnest([debits, credits]) FROM gold_ledger_balance
),
amounts AS (
    SELECT
        layer, currency,
        unnest(['gross_amount', 'interchange_fee', 'scheme_fee', 'acquirer_margin', 'net_to_merchant']) AS measure,
        unnest(parts) AS amount
    FROM clearing
    UNION ALL SELECT layer, currency, 'debits', if(direction = 'DEBIT', amount, 0) FROM ledger
    UNION ALL SELECT layer, currency, 'credits', if(direction = 'CREDIT', amount, 0) FROM ledger
    UNION ALL SELECT 'bronze', currency, 'amount', as_money(amount) FROM raw_payments
    UNION ALL SELECT 'silver', currency, 'amount', amount FROM silver_payments
    UNION ALL SELECT 'bronze', currency, 'net_amount', as_money(net_amount) FROM raw_settlement
    UNION ALL SELECT 'silver', currency, 'net_amount', net_amount FROM silver_settlement
    UNION ALL SELECT 'gold', currency, 'net_amount', net_amount FROM gold_settlement_positions
)
SELECT
    measure, currency,
    coalesce(sum(amount) FILTER (layer = 'bronze'), 0) AS bronze_total,
    coalesce(sum(amount) FILTER (layer = 'silver'), 0) AS silver_total,
    if(measure = 'amount', NULL, coalesce(sum(amount) FILTER (layer = 'gold'), 0)) AS gold_total
FROM amounts
GROUP BY measure, currency
