WITH valid AS (FROM judged_payments WHERE reason IS NULL),
base AS (
    SELECT DISTINCT ON (payment_id) *
    FROM valid
    WHERE ingested_at < '2026-04-06'
    ORDER BY ingested_at DESC, source_file, COLUMNS(*) NULLS FIRST
)
SELECT
    payment_id,
    CASE
        WHEN base.ingested_at IS NULL THEN 'INSERTED'
        WHEN rebuilt.ingested_at >= '2026-04-06' THEN 'UPDATED'
        ELSE 'KEPT'
    END AS outcome,
    base.status AS previous_status,
    rebuilt.status, rebuilt.amount, rebuilt.refunded_amount, rebuilt.source_file
FROM silver_payments AS rebuilt
LEFT JOIN base USING (payment_id)
